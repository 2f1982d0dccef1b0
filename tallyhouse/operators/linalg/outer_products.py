"""Sums of outer products, which reduce any number of vectors to one small symmetric matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyhouse.schemas import DOUBLE

# Up to this width the sums fit in one codegen aggregation; wider vectors use numpy on Arrow batches.
MAX_COMPILED_WIDTH = 12


def to_numpy_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a numpy matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def expand_upper_triangle(
    upper: Sequence[float] | np.ndarray, width: int
) -> np.ndarray:
    """Expand a packed upper triangle, or a stack of them, into full symmetric matrices."""
    upper = np.asarray(upper, dtype=float)
    rows, columns = np.triu_indices(width)
    matrix = np.empty((*upper.shape[:-1], width, width))
    matrix[..., rows, columns] = upper
    matrix[..., columns, rows] = upper
    return matrix


def upper_triangle_indices(width: int) -> Column:
    """Return an array of the ``(i, j)`` indices of an upper triangle, in row-major order."""
    last_index = lit(width - 1)

    def indices_for_row(i: Column) -> Column:
        return transform(
            sequence(i, last_index), lambda j: struct(i.alias("i"), j.alias("j"))
        )

    return flatten(transform(sequence(lit(0), last_index), indices_for_row))


def explode_upper_triangle(
    sums: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode a ``sum_outer_products`` result into one ``(i, j, value)`` row per ``i <= j``."""
    cells = arrays_zip(upper_triangle_indices(width), "upper")
    entries = sums.where(col("vectors") > 0).select(
        *keys, inline(cells).alias("cell", "value")
    )
    return entries.select(*keys, "cell.i", "cell.j", "value")


def sum_arrays(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum the equal-length arrays in column ``sums`` element-wise, per key."""
    elements = partials.select(*keys, posexplode("sums").alias("index", "value"))
    totals = elements.groupBy(*keys, "index").agg(F.sum("value").alias("value"))
    sorted_totals = sort_array(collect_list(struct("index", "value")))
    return totals.groupBy(*keys).agg(sorted_totals["value"].alias("sums"))


def _sum_outer_products_codegen(
    vectors: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    names = [f"_x{index}" for index in range(width)]
    wide_df = vectors.select(
        *keys, *(col("values")[i].alias(x) for i, x in enumerate(names))
    )
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(names, 2)
    )
    return wide_df.groupBy(*keys).agg(
        count("*").alias("vectors"), expr(f"array({products})").alias("upper")
    )


def _sum_outer_products_arrow(
    vectors: DataFrame, width: int, keys: Sequence[str]
) -> DataFrame:
    def compute_sums(matrix: np.ndarray) -> np.ndarray:
        return np.append(len(matrix), (matrix.T @ matrix)[np.triu_indices(width)])

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_numpy_matrix(batch["values"], width)
            if not keys:
                yield pa.record_batch({"sums": [compute_sums(matrix)]})
                continue
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "list")]
            )
            sums = [
                compute_sums(matrix[rows.values.to_numpy()])
                for rows in groups["_row_list"]
            ]
            yield from groups.select(keys).append_column(
                "sums", pa.array(sums)
            ).to_batches()

    rows = vectors.select(*keys, "values")
    # Sort by key so each batch contains few keys and emits few partial matrices.
    rows = rows.sortWithinPartitions(*keys) if keys else rows
    schema = StructType(
        [*rows.drop("values").schema, StructField("sums", ArrayType(DOUBLE))]
    )
    return sum_arrays(rows.mapInArrow(aggregate_batches, schema), keys).select(
        *keys,
        coalesce(get("sums", 0), lit(0)).cast("bigint").alias("vectors"),
        F.slice("sums", 2, width * (width + 1) // 2).alias("upper"),
    )


def sum_outer_products(
    vectors: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return, per key, the number of ``vectors`` and the row-major ``upper`` triangle of sum(v v^T).

    Column ``values`` holds the vectors, each with ``width`` finite elements. Each task pre-aggregates
    its rows, so about ``width**2 / 2`` numbers are shuffled per task and key, regardless of how many
    rows a key has. Without keys, the result always has exactly one row.
    """
    if width <= MAX_COMPILED_WIDTH:
        return _sum_outer_products_codegen(vectors, width, keys)
    return _sum_outer_products_arrow(vectors, width, list(keys))
