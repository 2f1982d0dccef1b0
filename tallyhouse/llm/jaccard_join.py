"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are assigned to small groups, each storing the union of its members' tokens
(shingle hashes). The matrix records which groups contain each token. A document's overlap with a
group's union is an upper bound on its overlap with any member, so it is compared with the members
only if that bound meets the threshold. Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set
Similarity Search".

The grouping affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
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
from tallyhouse.llm.frames import prepare_texts, store
from tallyhouse.llm.shingles import find_shared_shingles
from tallyhouse.operators.skew import PART, PARTS, SkewedKeys, join_to_summary

MAX_GROUP_MEMBERS = 256
MAX_GROUP_TOKENS = 2**17

_GROUPS_PER_BLOCK = 256
_COLUMNS_PER_CHUNK = 4096
_TOKEN_BYTES = 8
_LIST_FIELDS = dict.fromkeys(
    ["tokens", "ids", "weights", "sizes", "counts"], pa.list_(pa.int64())
)
_GROUPS_SCHEMA = pa.schema(
    dict.fromkeys(["group_id", "smallest", "largest"], pa.int64())
    | {"content": pa.struct(_LIST_FIELDS | {"places": pa.binary()})}
)

Counts = TypeVar("Counts", Column, np.ndarray)


def _meets_threshold(overlap: Counts, union: Counts, threshold: Fraction) -> Counts:
    return overlap * threshold.denominator >= union * threshold.numerator


class _Group(NamedTuple):
    """A group of documents and the union of their shared ``tokens``.

    Member m has ``sizes[m]`` tokens, of which ``counts[m]`` are in the union. ``places`` holds their
    indices into ``tokens``, concatenated across members.
    """

    tokens: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, content: pa.StructScalar) -> _Group:
        list_fields = (content[name].values.to_numpy() for name in cls._fields[:-1])
        return cls(*list_fields, arrays.from_blobs([content["places"]], np.int32))

    def members(self) -> Iterator[np.ndarray]:
        return (
            self.places[start:end]
            for start, end in pairwise(arrays.lengths_to_offsets(self.counts))
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Return the member-by-token incidence matrix for the given indices into ``tokens``."""
        matrix = np.zeros((len(self.ids), len(self.tokens)), bool)
        matrix[arrays.lengths_to_segment_ids(self.counts), self.places] = True
        return matrix[:, columns]


def _build_group_row(members: list[dict]) -> dict:
    token_sets = [np.frombuffer(member["shared"], np.int64) for member in members]
    tokens, token_indices = np.unique(np.concatenate(token_sets), return_inverse=True)
    sizes = [member["n_shingles"] for member in members]
    content = {
        "tokens": tokens,
        "ids": [member["doc_id"] for member in members],
        "weights": [member["weight"] for member in members],
        "sizes": sizes,
        "counts": [len(token_set) for token_set in token_sets],
        "places": token_indices.astype(np.int32).tobytes(),
    }
    group_id = members[0]["doc_id"]
    return {
        "group_id": group_id,
        "smallest": min(sizes),
        "largest": max(sizes),
        "content": content,
    }


def _form_groups(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Group rows sorted by ``min_hash``, starting a new group when it changes or a group is full."""
    members, num_tokens = [], 0
    for chunk in arrays.chunks(batches, "shared"):
        groups = []
        for row in chunk.to_pylist():
            num_row_tokens = len(row["shared"]) // _TOKEN_BYTES
            is_full = (
                len(members) == capacity
                or num_tokens + num_row_tokens > MAX_GROUP_TOKENS
            )
            if members and (is_full or row["min_hash"] != members[0]["min_hash"]):
                groups.append(_build_group_row(members))
                members, num_tokens = [], 0
            members.append(row)
            num_tokens += num_row_tokens
        yield pa.RecordBatch.from_pylist(groups, _GROUPS_SCHEMA)
    if members:
        yield pa.RecordBatch.from_pylist([_build_group_row(members)], _GROUPS_SCHEMA)


def _group_by_min_token(shingle_sets: DataFrame, capacity: int) -> DataFrame:
    """Group sets by minimum token (MinHash), which matches with probability equal to similarity."""
    sort_cols = ["min_hash", "n_shingles", "doc_id"]
    keyed = shingle_sets.withColumn(
        "min_hash", xxhash64(substring("shared", 1, _TOKEN_BYTES))
    )
    ordered = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return ordered.mapInArrow(
        partial(_form_groups, capacity=capacity), from_arrow_schema(_GROUPS_SCHEMA)
    )


def _emit_prefix_tokens(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Emit each group's tokens that are in some member's prefix and also occur in other groups.

    This is prefix filtering: two linked sets each lack at most a fraction ``1 - threshold`` of the
    other's tokens. With tokens ordered globally by group frequency, rarest first, their first common
    token must therefore fall within that leading fraction of both sets.
    """
    for batch in batches:
        prefix_tokens = []
        for content, token_counts in zip(batch["content"], batch["spread"]):
            group = _Group.read(content)
            tokens, group_counts = (
                field.to_numpy() for field in token_counts.values.flatten()
            )
            frequency = np.ones(len(group.tokens), np.int64)
            frequency[np.searchsorted(group.tokens, tokens)] = group_counts
            min_overlap = -(-group.sizes * threshold.numerator // threshold.denominator)
            in_prefix = np.zeros(len(group.tokens), bool)
            for indices, max_misses in zip(group.members(), group.counts - min_overlap):
                in_prefix[
                    indices[
                        np.argsort(frequency[indices], kind="stable")[: max_misses + 1]
                    ]
                ] = True
            prefix_tokens.append(group.tokens[in_prefix & (frequency > 1)])
        group_metadata = batch.select(["group_id", "smallest", "largest"])
        yield group_metadata.append_column(
            "token", pa.array(prefix_tokens, pa.list_(pa.int64()))
        )


def _candidate_group_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``group_id, other_id`` pairs that pass the prefix and length filters."""
    matrix = groups.select("group_id", explode("content.tokens").alias("token"))
    shared_tokens = store(
        matrix.groupBy("token").count().where(col("count") > 1), "tokens"
    )
    token_counts = collect_list(struct("token", "count")).alias("spread")
    matrix_with_counts = join_to_summary(
        matrix, shared_tokens, "token", "group_id", "count"
    )
    counts_by_group = matrix_with_counts.groupBy("group_id").agg(token_counts)
    overlapping_groups = groups.join(counts_by_group, "group_id")
    schema = "group_id bigint, smallest bigint, largest bigint, token array<bigint>"
    prefixes = overlapping_groups.mapInArrow(
        partial(_emit_prefix_tokens, threshold=threshold), schema
    )
    prefix_tokens = store(prefixes.withColumn("token", explode("token")), "probes")

    skewed_keys = SkewedKeys(prefix_tokens, ["token"], _GROUPS_PER_BLOCK)
    replicated = skewed_keys.copy(
        prefix_tokens.toDF("other_id", "other_smallest", "other_largest", "token")
    )
    joined = (
        skewed_keys.split(prefix_tokens, "group_id")
        .drop(PARTS)
        .join(replicated, ["token", PART])
    )
    is_candidate = (
        (col("group_id") < col("other_id"))
        & _meets_threshold(col("largest"), col("other_smallest"), threshold)
        & _meets_threshold(col("other_largest"), col("smallest"), threshold)
    )
    return joined.where(is_candidate).select("group_id", "other_id").distinct()


def _search_group(
    queries: _Group, group: _Group, threshold: Fraction
) -> list[np.ndarray]:
    """Prune queries by overlap with the group's union, then compare the rest with its members."""
    _, query_indices, group_indices = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    query_tokens = queries.incidence(query_indices)
    candidates = np.flatnonzero(
        _meets_threshold(query_tokens.sum(axis=1), queries.sizes, threshold)
    )
    if not len(candidates):
        return []
    query_tokens = query_tokens[candidates]
    member_tokens = group.incidence(group_indices)
    overlap = np.zeros((len(candidates), len(group.ids)), np.int64)
    for start in range(0, len(group_indices), _COLUMNS_PER_CHUNK):
        chunk = np.s_[:, start : start + _COLUMNS_PER_CHUNK]
        products = query_tokens[chunk].astype(np.float32) @ member_tokens[
            chunk
        ].T.astype(np.float32)
        overlap += products.astype(np.int64)
    linked = _meets_threshold(
        overlap, queries.sizes[candidates, None] + group.sizes - overlap, threshold
    )
    if queries is group:
        linked &= candidates[:, None] < np.arange(len(group.ids))
    query_nodes = Nodes(queries.ids[candidates], queries.weights[candidates])
    return [summarize_links(linked, query_nodes, Nodes(group.ids, group.weights))]


def _search_partition(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare each ``content`` group with ``other``, or with itself if ``other`` is null."""
    for batch in batches:
        summaries = []
        for content, other in zip(batch["content"], batch["other"]):
            group = _Group.read(content)
            queries = _Group.read(other) if other.is_valid else group
            summaries += _search_group(queries, group, threshold)
        yield build_links_batch(summaries)


def _find_links(groups: DataFrame, threshold: Fraction) -> DataFrame:
    contents = groups.select("group_id", "content")
    pairs = _candidate_group_pairs(groups, threshold)
    inter_group = pairs.join(contents, "group_id").join(
        contents.toDF("other_id", "other"), "other_id"
    )
    intra_group = contents.where(F.size("content.ids") > 1)
    comparisons = inter_group.unionByName(intra_group, allowMissingColumns=True).select(
        "content", "other"
    )
    return comparisons.mapInArrow(
        partial(_search_partition, threshold=threshold), LINKS_SCHEMA
    )


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID
    in its connected component) and ``n_links`` (the number of other documents directly linked).
    Shingles are compared by 64-bit hash. The threshold check uses integer arithmetic, so pairs
    exactly at the threshold are linked.

    Documents of equal size that differ only in shingles unique to each, such as exact duplicates or
    a template with a serial number, are joined through a single representative. Other similar
    documents are compared group by group; their links are counted but never materialised.

    A text that is null or has no words has no shingles and no links. A text with fewer than
    ``shingle_words`` words forms a single shingle. Rows with a null ID are dropped, and duplicate IDs
    keep the greatest text. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or group_members < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and shingles and groups not empty"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    size = col("n_shingles")
    num_shared = (octet_length("shared") / _TOKEN_BYTES).cast("bigint")
    can_link = (size > 0) & _meets_threshold(num_shared, size, min_similarity)
    class_key = concat(size.cast("string").cast("binary"), lit(b":"), "shared")
    shingle_sets = find_shared_shingles(
        prepare_texts(documents), shingle_words
    ).withColumns(
        {
            "digest": when(can_link, unhex(sha2(class_key, 256))),
            "self_linked": _meets_threshold(
                num_shared, 2 * size - num_shared, min_similarity
            ),
            "shared": when(can_link, col("shared")),
        }
    )
    shingle_sets = store(shingle_sets, "shingles")
    by_digest = shingle_sets.where(col("digest").isNotNull()).groupBy(
        "digest", "self_linked"
    )
    class_counts = by_digest.agg(
        F.min("doc_id").alias("node"), count("*").alias("weight")
    )
    classes = store(class_counts, "classes")
    representatives = classes.select(col("node").alias("doc_id"), "weight")
    linkable = shingle_sets.select("doc_id", "n_shingles", "shared").dropna()
    groups = store(
        _group_by_min_token(linkable.join(representatives, "doc_id"), group_members),
        "groups",
    )
    links = store(_find_links(groups, min_similarity), "links")
    return label_members(
        shingle_sets.select("doc_id", "n_shingles", "digest"), classes, links, "doc_id"
    )
