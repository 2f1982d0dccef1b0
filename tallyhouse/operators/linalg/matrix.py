"""Operators on a tall matrix, stored as one row per ``src_pos`` with a ``row_id`` and ``values``."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.parsing import with_pushdown_barrier
from tallyhouse.functions.vectors import (
    dot_constant,
    dot_dense,
    dot_sparse_dense,
    dot_sparse_sparse,
    is_sparse,
    sparse_get,
    to_sparse,
)
from tallyhouse.operators.linalg.outer_products import (
    to_numpy_matrix,
    sum_outer_products,
    expand_upper_triangle,
    explode_upper_triangle,
)
from tallyhouse.operators.skew import fits_broadcast, lookup_join
from tallyhouse.session import create_local_df

# About a megabyte of doubles.
ELEMENTS_PER_PANEL = 2**17
PRODUCTS_PER_BATCH = 2**18

_PRODUCTS = "row_pos long, row_sparse boolean, vector_pos long, vector_sparse boolean, value double"


def multiply_matrix_vector(
    matrix: DataFrame, vector: Sequence[float], *extra_columns: Column
) -> DataFrame:
    """Compute y = Ax as one ``(row_id, value)`` per row, without a shuffle.

    Rows with duplicate IDs are not merged. The vector is no larger than one row, so it is embedded
    in the query plan. ``extra_columns`` are passed through.
    """
    return matrix.select(
        "row_id", dot_constant(col("values"), vector).alias("value"), *extra_columns
    )


def to_coordinate_format(matrix: DataFrame) -> DataFrame:
    """Return the non-zero elements as ``(row, column, value)``, where ``row`` is the ``src_pos``."""
    elements = posexplode("values").alias("column", "value")
    return matrix.select(col("src_pos").alias("row"), elements).where(col("value") != 0)


def multiply_distributed_vector(
    entries: DataFrame, vector: DataFrame, transposed: bool = False
) -> DataFrame:
    """Compute Ax or A^T x for a coordinate-format matrix and a vector too large for one task.

    Both x and the result are ``(index, value)`` rows, with missing indices treated as 0.
    """
    output_key, join_key = ("column", "row") if transposed else ("row", "column")
    weights = vector.select(col("index").alias(join_key), col("value").alias("weight"))
    terms = lookup_join(entries, weights, join_key, spread_by=output_key)
    total = F.sum(col("value") * col("weight"))
    return terms.groupBy(col(output_key).alias("index")).agg(total.alias("value"))


def to_sparse_rows(matrix: DataFrame) -> DataFrame:
    """Replace ``values`` with a ``sparse`` column; ``is_sparse`` flags rows that benefit from it."""
    values = col("values")
    converted = with_pushdown_barrier(
        is_sparse=is_sparse(values), sparse=to_sparse(values)
    )
    return matrix.select("*", converted).drop("values")


def lookup_elements(rows: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Return the ``value`` at each index of each ``to_sparse_rows`` row, or null if none is stored."""
    exploded = rows.withColumn(
        "element_index", explode(lit(list(indices)).cast("array<int>"))
    )
    value = sparse_get(col("sparse"), col("element_index"))
    return exploded.select("src_pos", "row_id", "element_index", value.alias("value"))


def _multiply_by_panels(
    rows: DataFrame, vectors: DataFrame, value: Column, vectors_per_panel: int
) -> DataFrame:
    """Block-multiply rows by vectors; ``value`` is the dot product of a row and the ``vector`` struct.

    The vectors are packed into panels of bounded size, and each row is joined to every panel.
    """
    panel_count = max(1, math.ceil(vectors.count() / max(1, vectors_per_panel)))
    panel = pmod(xxhash64("src_pos"), lit(panel_count)).alias("panel")
    panels = vectors.groupBy(panel).agg(
        collect_list(struct(*vectors.columns)).alias("vectors")
    )
    panel_ids = sequence(lit(0).cast("bigint"), lit(panel_count - 1))
    joined = lookup_join(
        rows.withColumn("panel", explode(panel_ids)), panels, "panel", "src_pos"
    )
    pairs = joined.withColumn("vector", explode("vectors"))
    return pairs.select(
        col("src_pos").alias("row_pos"),
        col("is_sparse").alias("row_sparse"),
        col("vector.src_pos").alias("vector_pos"),
        col("vector.is_sparse").alias("vector_sparse"),
        value.alias("value"),
    )


def _add_pairing_column(products: DataFrame) -> DataFrame:
    flags = (col("row_sparse"), col("vector_sparse"))
    pairing = concat_ws(
        "_", *(when(flag, "sparse").otherwise("dense") for flag in flags)
    )
    return products.select("row_pos", "vector_pos", pairing.alias("pairing"), "value")


def _add_sparsity_flag(dense_df: DataFrame) -> DataFrame:
    return dense_df.select(
        "src_pos", "values", is_sparse(col("values")).alias("is_sparse")
    )


def _multiply_broadcast(rows: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Multiply Arrow batches of rows by ``vectors``, which must be small enough to broadcast."""
    table = vectors.toArrow()
    positions = table["src_pos"].to_numpy()
    sparse_flags = table["is_sparse"].to_numpy()
    weights = to_numpy_matrix(table["values"].combine_chunks(), width)
    broadcast_vectors = rows.sparkSession.sparkContext.broadcast(
        (positions, sparse_flags, weights)
    )
    rows_per_chunk = max(1, PRODUCTS_PER_BATCH // max(1, len(table)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, sparse_flags, weights = broadcast_vectors.value
        for batch in batches:
            for start in range(0, len(batch), rows_per_chunk):
                chunk = batch.slice(start, rows_per_chunk)
                columns = {
                    "row_pos": np.repeat(chunk["src_pos"], len(positions)),
                    "row_sparse": np.repeat(chunk["is_sparse"], len(positions)),
                    "vector_pos": np.tile(positions, len(chunk)),
                    "vector_sparse": np.tile(sparse_flags, len(chunk)),
                    "value": (
                        to_numpy_matrix(chunk["values"], width) @ weights.T
                    ).ravel(),
                }
                yield pa.record_batch(columns)

    return rows.mapInArrow(multiply, _PRODUCTS)


def multiply_matrix_by_vectors(
    matrix: DataFrame,
    vectors: DataFrame,
    width: int,
    panel_elements: int = ELEMENTS_PER_PANEL,
) -> DataFrame:
    """Multiply the matrix by many vectors, returning one ``value`` per row and vector.

    ``pairing`` labels the row and then the vector as sparse or dense. If the vectors are small
    enough to broadcast, the matrix is not shuffled; otherwise they are joined in panels.
    """
    rows = _add_sparsity_flag(matrix)
    columns = _add_sparsity_flag(vectors)
    if fits_broadcast(columns):
        return _add_pairing_column(_multiply_broadcast(rows, columns, width))
    value = dot_dense(col("values"), col("vector.values"), width)
    return _add_pairing_column(
        _multiply_by_panels(rows, columns, value, panel_elements // width)
    )


def multiply_sparse_by_vectors(
    rows: DataFrame,
    vectors: DataFrame,
    width: int,
    panel_elements: int = ELEMENTS_PER_PANEL,
) -> DataFrame:
    """Like ``multiply_matrix_by_vectors``, but for ``to_sparse_rows`` output, using only non-zeros."""
    with_sparse = _add_sparsity_flag(vectors).withColumn(
        "sparse", to_sparse(col("values"))
    )
    row, vector = col("sparse"), col("vector")
    value = when(
        vector["is_sparse"], dot_sparse_sparse(row, vector["sparse"])
    ).otherwise(dot_sparse_dense(row, vector["values"]))
    return _add_pairing_column(
        _multiply_by_panels(rows, with_sparse, value, panel_elements // width)
    )


def gram(matrix: DataFrame, width: int) -> DataFrame:
    """Return the Gram matrix A^T A (column dot products) as ``(i, j, value)`` for ``i <= j``."""
    return explode_upper_triangle(sum_outer_products(matrix, width), width)


def compute_leading_singular_vector(
    matrix: DataFrame, width: int, iterations: int = 20
) -> DataFrame:
    """Compute the leading right singular vector and its singular value by power iteration.

    Starting from a uniform vector v, each iteration computes A^T (Av) and normalizes it to unit
    length. This equals (A^T A)v, so the matrix is read once and the iterations run on its ``width``
    by ``width`` Gram matrix. Returns no rows if the matrix is empty or v becomes the zero vector.
    """
    schema = "column_index int, component double, singular_value double"
    sums = sum_outer_products(matrix, width).first()
    gram_matrix = (
        expand_upper_triangle(sums.upper, width)
        if sums.vectors
        else np.zeros((width, width))
    )
    vector = np.full(width, 1 / math.sqrt(width))
    for _ in range(iterations):
        vector = gram_matrix @ vector
        if not vector.any():
            return create_local_df(matrix.sparkSession, [], schema)
        vector /= math.hypot(*vector)
    singular_value = math.sqrt(vector @ gram_matrix @ vector)
    rows = [
        (index, component, singular_value) for index, component in enumerate(vector)
    ]
    return create_local_df(matrix.sparkSession, rows, schema)
