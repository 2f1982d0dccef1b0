"""Tests for vector expressions and matrix operators against NumPy and brute-force results."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, nullif

from tallyhouse.functions import vectors
from tallyhouse.operators.linalg import cooccurrence, matrix
from tallyhouse.operators.linalg.centrality import column_centrality, estimate_num_tasks
from tallyhouse.operators.linalg.outer_products import (
    sum_outer_products,
    expand_upper_triangle,
)
from tallyhouse.session import create_local_df
from tests.support import (
    assert_close,
    column,
    get_query_plan,
    rows,
    collect_rows,
    count_shuffles,
)


def random_sparse_matrix(num_rows, width, seed):
    """Generate a random matrix whose rows range from all zeros to dense.

    Values are multiples of 1/8, so their products are exact in double precision.
    """
    rng = np.random.default_rng(seed)
    mask = rng.random((num_rows, width)) < np.linspace(0, 1, num_rows)[:, None]
    return rng.integers(-40, 40, (num_rows, width)) / 8 * mask


def create_matrix_df(spark, values):
    data = [(index, f"r{index}", list(row)) for index, row in enumerate(values)]
    return create_local_df(
        spark, data, "src_pos long, row_id string, values array<double>"
    )


def dot_product_variants(weights):
    """Return the dot product of column ``values`` and ``weights`` from each implementation."""
    values_col = col("values")
    weights_col = lit(list(map(float, weights)))
    return [
        vectors.dot_dense(values_col, weights_col),
        vectors.dot_dense(values_col, weights_col, len(weights)),
        vectors.dot_constant(values_col, weights),
        vectors.dot_sparse_dense(vectors.to_sparse(values_col), weights_col),
        vectors.dot_sparse_sparse(
            vectors.to_sparse(values_col), vectors.to_sparse(weights_col)
        ),
    ]


def test_sparse_conversion_and_sparsity_threshold(spark):
    dense = [[1, 2, 3, 4], [0, 0, 5, 1], [0, -0.0, 0, 0], [-1, 0.5, 2, 0], []]
    sparse_df = matrix.to_sparse_rows(create_matrix_df(spark, dense))
    result_df = sparse_df.select("is_sparse", vectors.nnz(col("sparse")), "sparse.*")
    assert collect_rows(result_df) == [
        (False, 4, 4, [0, 1, 2, 3], [1, 2, 3, 4]),
        (True, 2, 4, [2, 3], [5, 1]),
        (True, 0, 4, [], []),
        (False, 3, 4, [0, 1, 2], [-1, 0.5, 2]),
        (True, 0, 0, [], []),
    ]


def test_lookup_returns_null_for_missing_elements(spark):
    sparse_df = matrix.to_sparse_rows(create_matrix_df(spark, [[0, 0, 5, 1]]))
    result_df = matrix.lookup_elements(sparse_df, [-1, 0, 2, 3, 4])
    assert column(result_df, "value") == [None, None, 5, 1, None]


@pytest.mark.parametrize("width", [4, 40])
def test_dot_products_match_numpy(spark, width):
    dense = random_sparse_matrix(12, width, 1)
    weights = random_sparse_matrix(5, width, 2)[3]
    products_df = create_matrix_df(spark, dense).select(
        array(*dot_product_variants(weights)).alias("all")
    )
    assert column(products_df, "all") == [[value] * 5 for value in dense @ weights]


def test_dot_product_raises_on_size_mismatch(spark):
    for product in dot_product_variants([1, 0, 3]):
        with pytest.raises(Exception, match="sizes 4 and 3"):
            create_matrix_df(spark, [[1, 2, 0, 0]]).select(product).collect()


def test_matrix_vector_product_avoids_shuffles_and_python_udfs(spark):
    matrix_df = spark.range(5).selectExpr(
        "id AS row_id", "array(id / 2, id / 4) AS values"
    )
    product_df = matrix.multiply_matrix_vector(matrix_df, [3.0, 4.0])
    assert count_shuffles(product_df) == 0 and "Python" not in get_query_plan(
        product_df
    )


def test_multiply_by_vectors_matches_matrix_product(spark, either_join, monkeypatch):
    monkeypatch.setattr(matrix, "PRODUCTS_PER_BATCH", 20)
    left = random_sparse_matrix(25, 16, 3)
    right = random_sparse_matrix(9, 16, 4)

    def classify_density(values):
        return "sparse" if (values == 0).sum() >= 8 else "dense"

    expected = [
        (i, j, f"{classify_density(row)}_{classify_density(vector)}", row @ vector)
        for i, row in enumerate(left)
        for j, vector in enumerate(right)
    ]
    dense_df = create_matrix_df(spark, left)
    weights_df = create_matrix_df(spark, right)
    sparse_df = matrix.to_sparse_rows(dense_df)
    assert (
        rows(
            matrix.multiply_matrix_by_vectors(
                dense_df, weights_df, 16, panel_elements=32
            )
        )
        == expected
    )
    assert (
        rows(
            matrix.multiply_sparse_by_vectors(
                sparse_df, weights_df, 16, panel_elements=32
            )
        )
        == expected
    )


def test_coordinate_matrix_multiplies_distributed_vector_with_optional_transpose(
    spark, either_join
):
    dense = random_sparse_matrix(30, 8, 9)
    entries_df = matrix.to_coordinate_format(create_matrix_df(spark, dense))
    for operand, transposed in [(dense, False), (dense.T, True)]:
        weights = np.arange(operand.shape[1]) % 3 / 2
        nonzeros = [(index, weight) for index, weight in enumerate(weights) if weight]
        vector_df = create_local_df(spark, nonzeros, "index long, value double")
        product = dict(
            rows(matrix.multiply_distributed_vector(entries_df, vector_df, transposed))
        )
        assert [product.get(index, 0) for index in range(len(operand))] == list(
            operand @ weights
        )


@pytest.mark.parametrize("width", [3, 20])
def test_outer_products_are_summed_per_key(spark, configure, width):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    dense = random_sparse_matrix(90, width, 5)
    keyed_df = create_matrix_df(spark, dense).withColumn(
        "key", nullif(col("src_pos") % 3, lit(0))
    )
    actual = rows(sum_outer_products(keyed_df, width, ["key"]))
    assert [(key, count) for key, count, _ in actual] == [(None, 30), (1, 30), (2, 30)]
    for start, (_, _, upper) in enumerate(actual):
        assert (
            expand_upper_triangle(upper, width) == dense[start::3].T @ dense[start::3]
        ).all()


def test_power_iteration_finds_leading_singular_pair(spark):
    dense = random_sparse_matrix(50, 20, 6) + 1
    _, singular_values, right_vectors = np.linalg.svd(dense)
    expected = [
        (i, abs(value), singular_values[0]) for i, value in enumerate(right_vectors[0])
    ]
    assert_close(
        rows(
            matrix.compute_leading_singular_vector(
                create_matrix_df(spark, dense), 20, 100
            )
        ),
        expected,
    )


def test_power_iteration_returns_no_rows_when_vector_becomes_zero(spark):
    assert (
        rows(
            matrix.compute_leading_singular_vector(
                create_matrix_df(spark, [[1, -1], [-2, 2]]), 2
            )
        )
        == []
    )


@pytest.mark.parametrize("links_per_list", [4, 1000])
def test_centrality_matches_dense_power_iteration_with_or_without_hubs(
    spark, links_per_list
):
    adjacency = np.random.default_rng(7).random((30, 12)) < 0.2
    adjacency[0, :] = adjacency[:, 0] = True
    entries_df = create_local_df(
        spark, np.argwhere(adjacency).tolist() * 2, "row long, col long"
    )
    scores = np.ones(12)
    for _ in range(6):
        scores = adjacency.T @ (adjacency @ scores)
        scores /= scores.sum()
    result_df = column_centrality(entries_df, "row", "col", 6, links_per_list)
    assert_close(
        rows(result_df), list(zip(range(12), adjacency.sum(axis=0), scores)), 1e-12
    )


def test_task_count_exceeds_core_count_only_for_large_graphs(spark, configure):
    configure("spark.sql.shuffle.partitions", 10_000)
    cores = spark.sparkContext.defaultParallelism
    edge_counts = [0, 200_000 * cores, 2_000_000 * cores, 10**12]
    assert [estimate_num_tasks(spark, n) for n in edge_counts] == [
        1,
        cores,
        4 * cores + 1,
        10_000,
    ]


def expected_top_cooccurrences(baskets, k):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked = {}
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda kv: (-kv[1], kv[0])
    ):
        ranked.setdefault(item, []).append((other, count))
    return sorted(
        (item, rank, *neighbor)
        for item, neighbors in ranked.items()
        for rank, neighbor in enumerate(neighbors[:k], 1)
    )


@pytest.mark.parametrize(
    ("large_basket", "products_per_tile"),
    [(1000, 10**6), (12, 10**6), (12, 100), (1, 30)],
    ids=["plain", "giants", "many tiles", "over 200 giants"],
)
def test_top_cooccurring_items_are_exact_under_skew(
    spark, monkeypatch, large_basket, products_per_tile
):
    monkeypatch.setattr(cooccurrence, "_ENTRIES_AT_ONCE", products_per_tile)
    monkeypatch.setattr(cooccurrence, "_MASK_BYTES_AT_ONCE", 20 * products_per_tile)
    rng = random.Random(8)
    items = ["", "é", "😀", "\uffee", "Z", *(f"item {i}" for i in range(75))]
    sizes = [70, 50, 40, 20, *(rng.randint(1, 4) for _ in range(220))]
    baskets = [{*rng.sample(items, size), *["hot"] * (size % 2)} for size in sizes]
    data = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    entries_df = create_local_df(
        spark, [*data, *data[::5], (0, None)], "cart int, article string"
    )
    result_df = cooccurrence.top_cooccurring_items(
        entries_df, "cart", "article", 3, large_basket, products_per_tile
    )
    assert rows(result_df) == expected_top_cooccurrences(baskets, 3)


def test_many_large_baskets_avoid_quadratic_cost(spark):
    """A naive pairwise computation would need five billion products for these baskets."""
    id_col = col("id")
    entries_df = spark.range(200 * 5000).select(id_col % 200, floor(id_col / 200))
    result_df = cooccurrence.top_cooccurring_items(
        entries_df.toDF("basket", "item"), "basket", "item", 1
    )
    assert rows(result_df) == [(item, 1, int(item == 0), 200) for item in range(5000)]


def test_tiles_encode_items_as_integers_and_bound_replication_by_sqrt_of_tile_count(
    spark,
):
    rng = random.Random(9)
    data = [
        (basket, f"i{n}") for basket in range(20) for n in rng.sample(range(999), 400)
    ]
    entries_df = create_local_df(spark, data, "basket int, item string")
    num_products = 20 * 400**2
    for num_tiles in (100, 1600):
        tiled_df, _, _ = cooccurrence.partition_into_tiles(
            entries_df, 1000, num_products // num_tiles
        )
        assert dict(tiled_df.dtypes)["items"] == "array<bigint>"
        assert (
            tiled_df.agg(F.sum(F.size("items"))).first()[0]
            <= len(data) * num_tiles**0.5
        )


def test_multiply_tile_does_not_materialize_all_products():
    items = np.arange(100)
    baskets = np.repeat(np.arange(400), len(items))
    batch = pa.record_batch({"baskets": [baskets], "items": [np.tile(items, 400)]})
    tracemalloc.start()
    try:
        top_items = pa.Table.from_batches(cooccurrence._multiply_tile(0, [batch], 1, 1))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows(top_items) == [(item, int(item == 0), 400) for item in items]
    assert peak_bytes < 8 * len(baskets) * len(items)
