"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from tallyhouse.folders import materialize
from tallyhouse.session import override_settings, get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` to shared storage, truncating lineage and removing upstream shuffle files.

    Spark exposes shuffle file cleanup only as a session setting, so it is enabled for the duration
    of the write. The setting does not affect query plans or results.
    """
    with override_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def deduplicate_by_key(
    df: DataFrame, key: str, first_by: str | None = None
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row for each remaining key.

    Rows are compared column by column or, if ``first_by`` is given, by that column and then as JSON,
    which supports any column type. The key column is checked for duplicates first to avoid shuffling
    full rows when it is already unique.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("_rows")).where(col("_rows") > 1).isEmpty():
        return df
    row = col("_row")
    ordering = struct(row[first_by], to_json(row)) if first_by else row
    grouped = df.select(key, struct("*").alias("_row")).groupBy(key)
    return grouped.agg(max_by(row, ordering).alias("_row")).select("_row.*")


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ID, with null texts as empty strings."""
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("bigint"), sanitize_text()), "doc_id"
    )


def total(df: DataFrame, value: Column) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def estimate_num_partitions(df: DataFrame, row_size: Column, per_partition: int) -> int:
    """Return enough partitions to average at most ``per_partition`` of total ``row_size`` each.

    The result is never less than the session's shuffle partition count.
    """
    required = math.ceil(total(df, row_size) / per_partition)
    return max(required, get_shuffle_partitions(df.sparkSession))
