"""Global running totals and successors without moving the whole table to a single partition.

Rows are range-partitioned and materialized so that a task retry cannot resample the boundaries. A
window function runs within each partition, and one broadcast row per partition supplies the values
needed from the other partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    first,
    lead,
    lit,
    spark_partition_id,
)

from tallyhouse.llm.frames import store

_RANGE_COLUMN = "_range"


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _RANGE_COLUMN, spark_partition_id()
    )
    return store(partitioned, "ranges")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum for each ``name: column`` entry in ``totals``.

    ``order_by`` must uniquely identify each row. Sums restart for each group of the ``within``
    columns, which must be non-null. Large groups are spread across multiple partitions.
    """
    partitioned = _range_partition(df, [*within, *order_by])
    keys = [_RANGE_COLUMN, *within]
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(col).alias(name) for name, col in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        *keys, *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    # Only a partition's first group can start in an earlier one, so at most one row each remains.
    joined = partitioned.join(broadcast(offsets.dropna()), keys, "left")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.withColumns(
        {
            name: coalesce(name, lit(0)) + F.sum(col).over(running_window)
            for name, col in totals.items()
        }
    ).drop(_RANGE_COLUMN)


def with_successor(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the next higher value of the unique ``key`` as ``output_col``, wrapping at the end."""
    partitioned = _range_partition(df, [key])
    min_keys = partitioned.groupBy(_RANGE_COLUMN).agg(F.min(key).alias("_head"))
    range_window = Window.orderBy(_RANGE_COLUMN)
    next_min_key = coalesce(
        lead("_head").over(range_window), first("_head").over(range_window)
    )
    joined = partitioned.join(
        broadcast(min_keys.select(_RANGE_COLUMN, next_min_key.alias(output_col))),
        _RANGE_COLUMN,
    )
    next_in_range = lead(key).over(Window.partitionBy(_RANGE_COLUMN).orderBy(key))
    return joined.withColumn(output_col, coalesce(next_in_range, output_col)).drop(
        _RANGE_COLUMN
    )
