"""Exact near-duplicate search over embeddings, using dual-tree traversal of cover trees.

The distinct vectors of each label are sorted so that similar ones are adjacent, then split into
bounded blocks. Each block becomes a cover tree, and consecutive trees are grouped into a forest
(identified by ``grove_id``). Spark prunes the forest pairs that are too far apart. Each remaining
pair goes to a task, which prunes the tree pairs that are too far apart and traverses the rest.
A tree is therefore shuffled once per candidate forest rather than once per candidate tree.

The result is exact for any data. The cost depends on the intrinsic dimension: when vectors are
spread uniformly over all directions, covering radii prune very little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import arrays
from tallyhouse.llm.components import (
    LINKS_SCHEMA,
    Nodes,
    label_members,
    build_links_batch,
    summarize_links,
)
from tallyhouse.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    Balls,
    CoverTree,
    build_tree_order,
    chord_distance,
    find_close_pairs,
    candidate_ball_pairs,
)
from tallyhouse.llm.frames import deduplicate_by_key, store
from tallyhouse.operators.skew import PART, PARTS, SkewedKeys

POINTS_PER_TREE = 1024
TREES_PER_FOREST = 32
MAX_FOREST_BYTES = 2**25

_FORESTS_PER_BLOCK = 256
_MIN_RADIUS = 2**-10
# Maximum rounding error in the cosine of two vectors with the same direction.
_ROUNDING_TOLERANCE = 2**-50
# ``centre`` is the forest's centre; ``radius`` is its distance to the tree's farthest point.
_TREES_SCHEMA = pa.schema(
    {
        "grove_id": pa.int64(),
        "space": pa.int64(),
        "centre": pa.list_(pa.float64()),
        "radius": pa.float64(),
        "content": pa.struct(
            dict.fromkeys(["ids", "weights", "levels", "points"], pa.binary())
        ),
    }
)


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into a matrix, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lsh_signatures(vectors: pa.Array) -> pa.Array:
    """Compute 32-bit LSH signatures from fixed random hyperplanes. Similar vectors share most bits."""
    dims = vectors.value_lengths().to_numpy()
    signatures = np.zeros(len(vectors), np.int64)
    for dim in np.unique(dims):
        row_idx = np.flatnonzero(dims == dim)
        hyperplanes = np.random.default_rng(0).standard_normal((dim, 32))
        signatures[row_idx] = (
            _normalize_rows(vectors.take(row_idx)) @ hyperplanes > 0
        ) @ (1 << np.arange(32))
    return pa.array(signatures)


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    """Split sorted rows into blocks of at most ``block_size`` rows that share one ``space``."""
    buffer, num_rows = [], 0
    for batch in batches:
        spaces = batch["space"].to_numpy()
        for start, end in pairwise(arrays.run_offsets(arrays.mark_run_starts(spaces))):
            while start < end:
                if buffer and (
                    num_rows == block_size
                    or buffer[0]["space"][0].as_py() != spaces[start]
                ):
                    yield pa.Table.from_batches(buffer)
                    buffer, num_rows = [], 0
                buffer.append(
                    batch.slice(start, min(end - start, block_size - num_rows))
                )
                start = start + len(buffer[-1])
                num_rows = num_rows + len(buffer[-1])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_trees(
    batches: Iterator[pa.RecordBatch], tree_points: int, grove_trees: int, finest: float
) -> Iterator[pa.RecordBatch]:
    """Build one tree per block, starting a new forest when ``space`` changes or the forest is full."""
    forest, free_capacity = {}, 0
    for block in _blocks(batches, tree_points):
        points = _normalize_rows(block["vector"].combine_chunks())
        space = block["space"][0].as_py()
        order, levels = build_tree_order(points, finest)
        ids, weights = (block[name].to_numpy()[order] for name in ("vec_id", "weight"))
        if free_capacity < 1 or space != forest["space"]:
            forest = {"grove_id": ids[0], "space": space, "centre": points[0]}
            free_capacity = min(grove_trees, MAX_FOREST_BYTES // points.nbytes)
        free_capacity -= 1
        fields = {
            "ids": ids,
            "weights": weights,
            "levels": levels,
            "points": points[order],
        }
        tree = {
            "radius": chord_distance(points @ forest["centre"]).max(),
            "content": {name: values.tobytes() for name, values in fields.items()},
        }
        yield pa.RecordBatch.from_pylist([forest | tree], _TREES_SCHEMA)


def _deserialize_tree(content: pa.StructScalar) -> tuple[CoverTree, Nodes]:
    ids, weights, levels, points = (
        arrays.from_blobs([blob], dtype)
        for blob, dtype in zip(
            content.values(), (np.int64, np.int64, np.uint8, np.float64)
        )
    )
    return CoverTree(points.reshape(len(ids), -1), levels), Nodes(ids, weights)


def _get_root_balls(forest: list[tuple[CoverTree, Nodes]]) -> Balls:
    centres, radii = zip(*((tree.points[0], tree.radius) for tree, _ in forest))
    return Balls(np.array(centres), np.array(radii))


def _search_forests(trees: pa.Table, min_cosine: float) -> Iterator[np.ndarray]:
    """Summarize the links between the trees of two forests, or within a single forest."""
    forests: dict[int, list[tuple[CoverTree, Nodes]]] = {}
    for forest_id, content in zip(trees["grove_id"].to_pylist(), trees["content"]):
        forests.setdefault(forest_id, []).append(_deserialize_tree(content))
    first = forests[min(forests)]
    second = forests[max(forests)]
    is_candidate = candidate_ball_pairs(
        _get_root_balls(first), _get_root_balls(second), min_cosine
    )
    for i, j in np.argwhere(np.triu(is_candidate) if first is second else is_candidate):
        (left, left_nodes), (right, right_nodes) = first[i], second[j]
        adjacency = find_close_pairs(left, right, min_cosine)
        if adjacency.any():
            yield summarize_links(
                np.triu(adjacency, 1) if left is right else adjacency,
                left_nodes,
                right_nodes,
            )


def _candidate_forest_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    """Return the forest pairs ``first_id <= second_id`` that covering radii cannot rule out."""
    forests = trees.groupBy("grove_id", "space", "centre").agg(
        F.max("radius").alias("radius")
    )
    skewed_keys = SkewedKeys(forests, ["space"], _FORESTS_PER_BLOCK)
    replicated = skewed_keys.copy(
        forests.toDF("other_id", "space", "other_centre", "other_radius")
    )
    joined = (
        skewed_keys.split(forests, "grove_id")
        .drop(PARTS)
        .join(replicated, ["space", PART])
    )
    squared_diffs = zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    max_distance = (
        col("radius")
        + col("other_radius")
        + float(chord_distance(threshold))
        + DISTANCE_TOLERANCE
    )
    pairs = joined.where(
        (col("grove_id") <= col("other_id")) & (distance <= max_distance)
    )
    return pairs.select("grove_id", "other_id").toDF("first_id", "second_id")


def _find_links(trees: DataFrame, threshold: float) -> DataFrame:
    def search_pair(group: pa.Table) -> pa.Table:
        summaries = _search_forests(group, min(threshold, 1 - _ROUNDING_TOLERANCE))
        return pa.Table.from_batches([build_links_batch([*summaries])])

    pairs = _candidate_forest_pairs(trees, threshold)
    exploded_pairs = pairs.withColumn(
        "grove_id", explode(array_distinct(array(*pairs.columns)))
    )
    # Force a sort-merge join so Spark does not broadcast the trees based on their compressed size.
    pair_trees = (
        trees.select("grove_id", "content")
        .hint("merge")
        .join(exploded_pairs, "grove_id")
    )
    return pair_trees.groupBy(*pairs.columns).applyInArrow(search_pair, LINKS_SCHEMA)


def _prepare_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Deduplicate by id and give each valid vector a ``digest`` shared only by exact duplicates."""
    label = col(within) if within else lit(0)
    vector = col("embedding").cast("array<double>")
    projected = embeddings.select(
        col("vec_id").cast("bigint"), label.alias("label"), vector.alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    digest = concat_ws(
        ":", *(xxhash64(lit(seed), "label", "vector") for seed in (1, 2))
    )
    return deduplicate_by_key(projected, "vec_id").withColumn(
        "digest", when(is_valid, digest)
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    tree_points: int = POINTS_PER_TREE,
    grove_trees: int = TREES_PER_FOREST,
) -> DataFrame:
    """Link rows with equal ``within`` whose ``embedding`` cosine similarity is >= ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    smallest id). Cosines are computed in double precision. Exact duplicates are searched only
    once. ``tree_points`` and ``grove_trees`` bound a task's memory and do not affect the result.
    If ``within`` is None, all rows are compared.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if any
    element is null or not finite. Vectors of different dimensions are never linked. Rows with a
    null id are dropped, and for duplicate ids the greatest row is kept. Other columns are ignored.
    Empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or min(tree_points, grove_trees) < 1:
        raise ValueError(
            "The threshold must be a cosine, and trees and groves not empty"
        )
    vectors = store(_prepare_vectors(embeddings, within), "vectors")
    valid_vectors = vectors.where(col("digest").isNotNull())
    digest_groups = valid_vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"), count("*").alias("weight")
    )
    classes = store(digest_groups.withColumn("self_linked", lit(True)), "classes")
    representatives = classes.select(col("node").alias("vec_id"), "weight")
    distinct_vectors = valid_vectors.join(representatives, "vec_id").select(
        xxhash64("label", size("vector")).alias("space"),
        arrow_udf(_lsh_signatures, "bigint")("vector").alias("cell"),
        "vec_id",
        "weight",
        "vector",
    )
    sort_keys = ["space", "cell", "vec_id"]
    sorted_vectors = (
        store(distinct_vectors, "points")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    min_radius = max(float(chord_distance(threshold)) / 2, _MIN_RADIUS)
    build_trees = partial(
        _build_trees,
        tree_points=tree_points,
        grove_trees=grove_trees,
        finest=min_radius,
    )
    trees = store(
        sorted_vectors.mapInArrow(build_trees, from_arrow_schema(_TREES_SCHEMA)),
        "trees",
    )
    links = store(_find_links(trees, threshold), "links")
    labelled = label_members(
        vectors.select("vec_id", "digest"), classes, links, "vec_id"
    )
    is_canonical = col("vec_id") == col("component_id")
    return labelled.select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )
