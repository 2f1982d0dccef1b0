"""Top-k selection, deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= k)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``."""
    return top_per_key(df, keys, [desc(order_by)], 1, "_position").drop("_position")


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    in_key_order: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``current``, replacing the entire row when the key matches.

    Key comparison is null-safe. Among incoming rows with the same key, the one with the highest
    ``order_by`` is kept, or an arbitrary one if it is not given. Both sides go through a single
    shuffle, which is range-partitioned by key if ``in_key_order`` is set.
    """
    # Existing rows have a null recency, so they sort after all incoming rows.
    recency = struct(lit(True) if order_by is None else order_by).alias("_recency")
    combined = current.unionByName(
        incoming.select(*current.columns, recency), allowMissingColumns=True
    )
    combined = combined.repartitionByRange(*keys) if in_key_order else combined
    return last_per_key(combined, keys, "_recency").drop("_recency")


def with_merge_action(
    merged: DataFrame, existing: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Add an ``action`` column recording how the merge affected each row.

    ``existing`` is the table before the merge and ``updates`` holds the upserted rows. The action
    is ``replaced`` if the key is in both, ``inserted`` if only in ``updates`` and ``kept`` if only
    in ``existing``.
    """
    flagged = merged.join(
        existing.select(key, lit(True).alias("_stored")), key, "left"
    ).join(updates.select(key, lit(True).alias("_written")), key, "left")
    action = (
        when(isnull("_written"), "kept")
        .when(isnull("_stored"), "inserted")
        .otherwise("replaced")
    )
    return flagged.select(*merged.columns, action.alias("action"))
