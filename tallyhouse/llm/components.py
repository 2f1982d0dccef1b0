"""Group near duplicates into connected components without materializing every link.

A similarity join compares two blocks of rows at a time. ``summarize_links`` reduces all links
between the two to one row per linked node, and ``label_members`` turns those rows into each
member's link count and connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tallyhouse.llm.frames import store
from tallyhouse.operators.skew import join_to_summary

LINKS_SCHEMA = "node bigint, parent bigint, n_links bigint"
EDGES_IN_MEMORY = 1_000_000


class Nodes(NamedTuple):
    """The row ids of a block, and the number of exact duplicates each row represents."""

    ids: np.ndarray
    weights: np.ndarray


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]``; each set's root is its smallest node."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def summarize_links(adjacency: np.ndarray, left: Nodes, right: Nodes) -> np.ndarray:
    """Reduce the adjacency matrix between two blocks to rows of ``LINKS_SCHEMA``.

    The matrix must mark each link once. A node's parent is the smallest node reachable through
    these links. No edge list is materialized: in each pass every node follows one link out of its
    tree, which at least halves the number of trees left to merge.
    """
    row_mask = adjacency.any(axis=1)
    col_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask].compress(col_mask, axis=1)
    ids, inverse = np.unique(
        np.append(left.ids[row_mask], right.ids[col_mask]), return_inverse=True
    )
    left_idx, right_idx = np.split(inverse, [len(adjacency)])
    roots = np.arange(len(ids))
    counts = np.zeros(len(ids), np.int64)
    counts[left_idx] += np.einsum("ij,j->i", adjacency, right.weights[col_mask])
    counts[right_idx] += np.einsum("ij,i->j", adjacency, left.weights[row_mask])
    while adjacency.any():
        has_link = np.append(adjacency.any(axis=1), adjacency.any(axis=0))
        neighbors = np.append(
            right_idx[adjacency.argmax(axis=1)], left_idx[adjacency.argmax(axis=0)]
        )
        roots = _union_trees(roots, inverse[has_link], neighbors[has_link])
        adjacency &= roots[left_idx, None] != roots[right_idx]
    return np.column_stack([ids, ids[roots], counts])


def build_links_batch(summaries: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate([np.empty((0, 3), np.int64), *summaries])
    return pa.record_batch(list(rows.T), names=["node", "parent", "n_links"])


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    ids, inverse = np.unique(endpoints, return_inverse=True)
    parents = ids[_union_trees(np.arange(len(ids)), *np.split(inverse, 2))]
    return pa.record_batch(
        {"node": ids[ids != parents], "parent": parents[ids != parents]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, in bounded chunks, into stars with the same connectivity."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= EDGES_IN_MEMORY:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _contract_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    """Contract up to ``max_edges`` edges. Larger partitions mean fewer remaining iterations."""
    distinct_edges = (
        edges.where(col("node") != col("parent")).select("node", "parent").distinct()
    )
    num_partitions = max(1, math.ceil(max_edges / EDGES_IN_MEMORY))
    return store(
        distinct_edges.coalesce(num_partitions).mapInArrow(
            _contract_partition, distinct_edges.schema
        ),
        "edges",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has two parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("edges")
    )
    return degrees.where((col("parents") > 0) & (col("edges") > 1)).isEmpty()


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its smallest parent's parent; move its other edges to the smallest parent."""
    min_parents = store(
        edges.groupBy("node").agg(F.min("parent").alias("smallest")), "parents"
    )
    joined = edges.join(min_parents, "node").join(
        min_parents.toDF("parent", "above"), "parent", "left"
    )
    is_min_parent = col("parent") == col("smallest")
    return joined.select(
        when(is_min_parent, col("node")).otherwise(col("smallest")).alias("node"),
        coalesce("above", "parent").alias("parent"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``node, component_id`` rows from ``node, parent`` edges.

    The smallest node of each component is omitted. Every iteration halves the depth of the trees
    and then contracts the edges within each partition. Each iteration is materialized, so losing
    an executor costs at most one.
    """
    edges = _contract_edges(edges, edges.count())
    while not _is_star_forest(edges):
        edges = _contract_edges(_shortcut_edges(edges), edges.count())
    return edges.toDF("node", "component_id")


def label_members(
    members: DataFrame, classes: DataFrame, links: DataFrame, key: str
) -> DataFrame:
    """Replace each member's ``digest`` with its ``component_id`` and ``n_links``.

    ``classes`` has one row per digest: the ``node`` that represented its members in the join, the
    member count as ``weight``, and ``self_linked``, which is true if the members all link to each
    other. ``links`` has ``LINKS_SCHEMA``. A member with a null digest has no links. ``key`` is the
    id column of ``members``.
    """
    external_counts = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    internal_count = when(col("self_linked"), col("weight") - 1).otherwise(0)
    components = connected_components(links)
    labelled_classes = classes.join(external_counts, "node", "left").join(
        components, "node", "left"
    )
    labels = labelled_classes.select(
        "digest",
        coalesce("component_id", "node").alias("component_id"),
        (coalesce("outside", lit(0)) + internal_count).alias("n_links"),
    )
    component_id = when(col("n_links") > 0, col("component_id")).otherwise(col(key))
    joined = join_to_summary(members, labels, "digest", key, "weight", count_on=classes)
    labelled_members = joined.withColumn("component_id", component_id)
    singletons = members.where(col("digest").isNull()).withColumns(
        {"component_id": col(key), "n_links": lit(0).cast("bigint")}
    )
    return labelled_members.unionByName(singletons).drop("digest")
