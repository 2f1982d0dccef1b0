from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.llm.cover_tree import CoverTree, build_tree_order, find_close_pairs
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.session import create_local_df
from tests.llm.corpora import (
    find_connected_components,
    assign_random_ids,
    add_conflicting_columns,
)
from tests.support import rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def embeddings(spark, records):
    schema = "vec_id long, label int, embedding array<double>"
    return add_conflicting_columns(create_local_df(spark, records, schema))


def random_unit_vectors(seed, count, width):
    points = np.random.default_rng(seed).normal(size=(count, width))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points):
    order, levels = build_tree_order(points, 0.05)
    return CoverTree(points[order], levels), levels


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree, levels = build_cover_tree(random_unit_vectors(1, 400, 3))
    for level in range(1, levels.max()):
        for start, end in pairwise(run_offsets(levels <= level)):
            node = tree.points[start:end]
            assert np.linalg.norm(node - node[0], axis=1).max() <= 2 / 2**level + 1e-9
        for start, end in pairwise(run_offsets(levels < level)):
            centres = tree.points[start:end][levels[start:end] <= level]
            assert all(
                math.dist(*pair) > 2 / 2**level for pair in combinations(centres, 2)
            )


@pytest.mark.parametrize("width", [2, 4, 40])
@pytest.mark.parametrize("cosine", [0.999, 0.98, 0.3, -0.5])
def test_dual_tree_traversal_matches_brute_force(width, cosine):
    left, right = (
        build_cover_tree(random_unit_vectors(seed, 150 * seed, width))[0]
        for seed in (1, 2)
    )
    assert (
        find_close_pairs(left, right, cosine)
        == (left.points @ right.points.T >= cosine)
    ).all()


@pytest.mark.parametrize("width", [3, 64, 2000])
@pytest.mark.parametrize("cosine", [1 - 1e-9, 0.98, 0.0])
def test_single_precision_pruning_keeps_pairs_just_above_threshold(width, cosine):
    points = random_unit_vectors(1, 200, width)
    normals = random_unit_vectors(2, 200, width)
    normals -= points * np.sum(points * normals, axis=1, keepdims=True)
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    cosines = cosine + np.resize([1e-12, -1e-12], (200, 1))
    left = build_cover_tree(points)[0]
    right = build_cover_tree(cosines * points + np.sqrt(1 - cosines**2) * normals)[0]
    is_close = find_close_pairs(left, right, cosine)
    assert (
        is_close.sum() >= 100
        and (is_close == (left.points @ right.points.T >= cosine)).all()
    )


@pytest.fixture(scope="module")
def vectors():
    """Clusters near the threshold, a chain, duplicates, mixed dimensions and invalid rows."""
    rng = np.random.default_rng(2)
    centres = random_unit_vectors(3, 6, 16)
    points = [centres[n % 6] + rng.normal(0, 0.04, 16) for n in range(200)]
    points += [
        np.array([math.cos(n / 6), math.sin(n / 6)]) * 10.0**n for n in range(-15, 15)
    ]
    labelled = [
        (int(n < 200 and n % 5 == 0), list(vector)) for n, vector in enumerate(points)
    ]
    labelled += [(0, [1e300, 1e300]), (0, [1e-300, 1e-300]), *labelled[:30]]
    labelled += [
        (None, [1.0, 1.0]),
        *((0, vector) for vector in INVALID_EMBEDDINGS),
    ] * 2
    return assign_random_ids(random.Random(1), labelled)


@pytest.mark.parametrize(
    ("within", "tree_points", "grove_trees"),
    [("label", 1024, 32), ("label", 9, 32), ("label", 9, 3), (None, 50, 1)],
)
def test_links_and_components_match_brute_force(
    spark, vectors, within, tree_points, grove_trees
):
    unit_vectors = {
        vec_id: (
            (label if within else 0, len(vector)),
            np.divide(vector, math.hypot(*vector)),
        )
        for vec_id, (label, vector) in vectors.items()
        if not any(vector is invalid for invalid in INVALID_EMBEDDINGS)
        and (label is not None or not within)
    }
    links = [
        (id_a, id_b)
        for (id_a, (group_a, a)), (id_b, (group_b, b)) in combinations(
            unit_vectors.items(), 2
        )
        if group_a == group_b and a @ b >= 0.98
    ]
    df = embeddings(spark, [(vec_id, *row) for vec_id, row in vectors.items()])
    assert rows(
        find_near_duplicate_vectors(df, 0.98, within, tree_points, grove_trees)
    ) == sorted(
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (root, n_links) in find_connected_components(vectors, links).items()
    )


def test_counts_exact_duplicates_without_pairwise_comparison(spark):
    duplicates_df = spark.range(100_000).select("id", lit([1.0, 2.0]), lit("a"))
    result_df = find_near_duplicate_vectors(
        duplicates_df.toDF("vec_id", "embedding", "label")
    )
    assert rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 99_999, 100_000)
    ]


def test_deduplicates_rows_and_handles_empty_input(spark):
    records = [(1, 0, [1.0]), (1, 0, [1.0]), (None, 0, [1.0])]
    assert rows(find_near_duplicate_vectors(embeddings(spark, records))) == [
        (1, 0, 1, True)
    ]
    assert rows(find_near_duplicate_vectors(embeddings(spark, []))) == []
