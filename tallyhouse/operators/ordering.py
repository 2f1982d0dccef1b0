"""Operators that depend on file order, implemented without a global sort.

File order is defined by a column of unique integers such as ``src_pos``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright

from tallyhouse.folders import materialize
from tallyhouse.operators.selection import Selection, select_ranks
from tallyhouse.session import create_local_df

# Positions are unique, so a block holds at most 2**20 rows and a region at most 2**20 blocks. With
# byte offsets as positions, a block is a megabyte of input and a region a terabyte.
BLOCK_BITS = 20
_BLOCKS_PER_REGION_BITS = 20


def get_block_id(position: Column | str) -> Column:
    return shiftright(position, BLOCK_BITS)


def sum_preceding(count_col: str, window: WindowSpec) -> Column:
    """Return the running sum of ``count_col`` over ``window``, excluding the current row."""
    running_sum = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_sum - col(count_col)


def _compute_region_offsets(block_counts: DataFrame) -> DataFrame:
    """Count the rows preceding each ``region``. There is only one region per terabyte or file."""
    region_counts = dict(sorted(block_counts.groupBy("region").sum("count").collect()))
    offsets = zip(region_counts, accumulate(region_counts.values(), initial=0))
    return create_local_df(
        block_counts.sparkSession, offsets, "region bigint, before_region bigint"
    )


def _compute_block_offsets(df: DataFrame, order_by: str) -> DataFrame:
    """Compute each ``_block``'s ``_offset``: the number of rows in all preceding blocks."""
    blocks = df.select(get_block_id(order_by).alias("_block"))
    blocks = blocks.withColumn("region", shiftright("_block", _BLOCKS_PER_REGION_BITS))
    block_counts = materialize(blocks.groupBy("region", "_block").count(), "blocks")
    offset_in_region = sum_preceding(
        "count", Window.partitionBy("region").orderBy("_block")
    )
    joined = block_counts.join(_compute_region_offsets(block_counts), "region")
    return joined.select(
        "_block", (col("before_region") + offset_in_region).alias("_offset")
    )


def add_row_index(
    df: DataFrame, index_col: str, order_by: str = "src_pos"
) -> DataFrame:
    """Add a 0-based row index in file order, shuffling the rows only once, by block."""
    index_in_block = (
        row_number().over(Window.partitionBy("_block").orderBy(order_by)) - 1
    )
    numbered = df.withColumn("_block", get_block_id(order_by)).withColumn(
        index_col, index_in_block
    )
    with_offsets = numbered.join(_compute_block_offsets(df, order_by), "_block")
    return with_offsets.select(
        *df.columns, (col("_offset") + col(index_col)).alias(index_col)
    )


def find_percent_cutoffs(
    df: DataFrame, percents: Sequence[float], order_by: str = "src_pos"
) -> dict[float, int]:
    """Map each percentage to its last row's position, omitting empty subsets and 100 percent."""
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"Percentages must lie between 0 and 100: {list(percents)}")
    if not (partial_percents := [percent for percent in percents if percent < 100]):
        return {}

    def get_cutoff_ranks(count: int) -> list[int]:
        return [math.floor(count * (percent / 100)) - 1 for percent in partial_percents]

    positions = df.select(lit(0).alias("series"), col(order_by).alias("value"))
    count, position_by_rank, *_ = select_ranks(positions, get_cutoff_ranks).get(
        0, Selection(0, {})
    )
    return {
        p: position_by_rank[rank]
        for p, rank in zip(partial_percents, get_cutoff_ranks(count))
        if rank >= 0
    }


def take_percents(
    df: DataFrame,
    percents: Sequence[float],
    order_by: str = "src_pos",
    cutoffs: Mapping[float, int] | None = None,
) -> dict[float, DataFrame]:
    """For each percentage, return the first ``floor(n * (percent / 100))`` of the ``n`` rows.

    All cutoff positions are computed together by counting, unless ``cutoffs`` provides the result
    of ``find_percent_cutoffs`` for the same positions. Each subset is then a simple filter that is
    pushed down to the scan, so no rows are shuffled.
    """
    cutoffs = (
        find_percent_cutoffs(df, percents, order_by) if cutoffs is None else cutoffs
    )
    subsets = {
        percent: df if percent == 100 else df.where(lit(False)) for percent in percents
    }
    return subsets | {
        percent: df.where(col(order_by) <= cutoff)
        for percent, cutoff in cutoffs.items()
    }


def take_percent(
    df: DataFrame,
    percent: float,
    order_by: str = "src_pos",
    cutoffs: Mapping[float, int] | None = None,
) -> DataFrame:
    """Return the first ``percent`` of the rows in file order: a prefix, not a random sample."""
    return take_percents(df, [percent], order_by, cutoffs)[percent]
