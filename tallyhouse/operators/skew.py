"""Skew-aware joins and aggregations for data where a few keys account for most rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyhouse.folders import materialize
from tallyhouse.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    create_local_df,
    run_concurrently,
    get_shuffle_partitions,
)

PARTS = "_parts"
PART = "_part"

ROWS_PER_PART = 100_000
# Caps the list of skewed keys, which is broadcast. Keys beyond the cap are not salted, but each
# accounts for less than 1 / MAX_HEAVY_KEYS of all rows.
MAX_HEAVY_KEYS = 100_000

# Inputs below the first threshold are not worth repartitioning. Up to the second, they are
# repartitioned without checking their parallelism. Above the third, they have enough row groups.
_TINY_BYTES = 2**16
_ONE_SPLIT_BYTES = 2**24
_SURELY_PARALLEL_BYTES = 2**30

_MEASURED: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


class SkewedKeys:
    """Keys with more than ``rows_per_bucket`` rows, and the number of salt buckets for each.

    Keys are counted once, on construction, so all DataFrames salted or replicated by one instance
    use the same buckets. The choice of keys affects only load balancing, never results.
    If ``df`` is already aggregated to one row per key, pass its count column as ``counted_in``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_bucket: int = ROWS_PER_PART,
        max_buckets: int | None = None,
        counted_in: str | None = None,
    ) -> None:
        row_count = col(counted_in or "_rows")
        counts_df = (
            df if counted_in else df.groupBy(*keys).agg(count("*").alias("_rows"))
        )
        top_keys_df = (
            counts_df.where(row_count > rows_per_bucket)
            .orderBy(row_count.desc())
            .limit(MAX_HEAVY_KEYS)
        )
        bucket_counts = top_keys_df.select(
            *(col(key).alias(f"_heavy_{key}") for key in keys),
            least(ceil(row_count / rows_per_bucket), lit(max_buckets)).alias(PARTS),
        ).toArrow()
        self._keys = keys
        self._listing = (
            df.sparkSession.createDataFrame(bucket_counts)
            if len(bucket_counts)
            else None
        )

    def __bool__(self) -> bool:
        return self._listing is not None

    def count_parts(self, df: DataFrame) -> DataFrame:
        """Add ``PARTS``, the number of salt buckets for each row's key (1 unless it is skewed)."""
        one = lit(1).cast("bigint")
        if not self:
            return df.withColumn(PARTS, one)
        join_condition = [
            col(key).eqNullSafe(col(f"_heavy_{key}")) for key in self._keys
        ]
        joined_df = df.join(broadcast(self._listing), join_condition, "left")
        return joined_df.select(*df.columns, coalesce(PARTS, one).alias(PARTS))

    def split(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Salt skewed keys by hashing ``spread_by``, adding ``PARTS`` and the salt column ``PART``.

        Unlike a random salt, a hash assigns a row to the same bucket when a task is retried.
        """
        return self.count_parts(df).withColumn(
            PART, pmod(xxhash64(spread_by), col(PARTS))
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt (``PART``) of its key, to join with ``split`` output."""
        salts = explode(sequence(lit(0).cast("bigint"), col(PARTS) - 1))
        return self.count_parts(df).withColumn(PART, salts).drop(PARTS)


def count_skewed_values(
    df: DataFrame, columns: Sequence[str], name: str
) -> list[DataFrame]:
    """Return each column's skewed non-null values, with their row counts in column ``name``.

    All columns are counted eagerly, in one pass. The results are capped as in ``SkewedKeys``.
    """
    grouped = df.groupingSets([[column] for column in columns], *columns)
    skewed_df = grouped.agg(count("*").alias(name)).where(col(name) > ROWS_PER_PART)
    top_values_df = skewed_df.orderBy(desc(name)).limit(len(columns) * MAX_HEAVY_KEYS)
    local_df = create_local_df(
        df.sparkSession, top_values_df.collect(), top_values_df.schema
    )
    return [local_df.select(column, name).dropna() for column in columns]


def sketch_merge_salt(spark: SparkSession) -> Column:
    """Return a salt column to group by when merging sketches in two stages.

    Every task builds one sketch per key. Grouping by the key alone would send all of a hot key's
    sketches to one task; the salt spreads them over several, whose results are then merged.
    """
    return (spark_partition_id() % math.isqrt(get_shuffle_partitions(spark))).alias(
        "_merge_group"
    )


def _field_size_sql(field: StructField) -> str:
    quoted_name = f"`{field.name.replace('`', '``')}`"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({quoted_name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"8L + coalesce(octet_length(to_json({quoted_name})), 0)"


def row_bytes(frame: DataFrame) -> Column:
    """Return an expression for the decoded size of each row, in bytes."""
    return expr(" + ".join(map(_field_size_sql, frame.schema)))


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether a DataFrame's decoded size is within the session's broadcast threshold.

    The planner's estimate is unreliable: it ignores filters, and a few megabytes of Parquet can
    decode to gigabytes. The size is therefore measured once per DataFrame and cached.
    """
    threshold = get_broadcast_threshold(frame.sparkSession)
    if threshold < 0:
        return False
    if frame not in _MEASURED:
        # Sum the row sizes of a local DataFrame on the driver to avoid launching a Spark job.
        size_expr = row_bytes(frame) if frame.isLocal() else F.sum(row_bytes(frame))
        _MEASURED[frame] = sum(
            size or 0 for (size,) in frame.select(size_expr).collect()
        )
    return _MEASURED[frame] <= threshold


def split_for_broadcast(frame: DataFrame, key: str, max_chunks: int) -> list[DataFrame]:
    """Split by a hash of ``key`` into at most ``max_chunks`` broadcastable chunks, or return []."""
    if fits_broadcast(frame):
        return [frame]
    threshold = get_broadcast_threshold(frame.sparkSession)
    # Hashing produces uneven chunks, so leave 10% headroom.
    if (
        threshold <= 0
        or (num_chunks := math.ceil(1.1 * _MEASURED[frame] / threshold)) > max_chunks
    ):
        return []
    chunks = [
        frame.where(pmod(xxhash64(key), num_chunks) == index)
        for index in range(num_chunks)
    ]
    return chunks if all(map(fits_broadcast, chunks)) else []


def measure_dimensions_concurrently(*dimensions: DataFrame) -> None:
    """Measure and cache dimension sizes concurrently, so later joins need not do it serially."""
    size_checks = [
        partial(fits_broadcast, frame) for frame in dimensions if frame not in _MEASURED
    ]
    run_concurrently(dimensions[0].sparkSession, size_checks)


def materialize_dimension(frame: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table for use in ``lookup_join``.

    This avoids running the aggregation twice, once for the size check and once for the join.
    """
    return materialize(frame, "dimension")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    count_on: DataFrame | None = None,
    dimension_key: str | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join facts to a dimension on a join key that may be skewed.

    If the dimension's measured size allows, it is broadcast and the facts are not shuffled.
    Otherwise a sort-merge join is used, with skewed keys salted by ``spread_by``, a column that
    varies within each key. If the facts are expensive to compute, pass a cheaper DataFrame with a
    similar key distribution as ``count_on`` for skew detection; if that is already aggregated to
    one row per key, pass its count column as ``counted_in``. ``dimension_key`` is the dimension's
    join key column, if it differs from ``key``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or drops facts; it cannot be a {how} join")
    can_broadcast = fits_broadcast(dimension)
    dimension = dimension.withColumnRenamed(dimension_key or key, key)
    if can_broadcast:
        return facts.join(broadcast(dimension), key, how)
    max_buckets = 4 * get_shuffle_partitions(facts.sparkSession)
    keys_df = facts if count_on is None else count_on
    skewed_keys = SkewedKeys(keys_df, [key], ROWS_PER_PART, max_buckets, counted_in)
    # The merge hints stop Spark from broadcasting the oversized dimension on its own size estimate.
    if not skewed_keys:
        return facts.join(dimension.hint("merge"), key, how)
    salted_df = skewed_keys.split(facts, spread_by).drop(PARTS)
    return salted_df.join(
        skewed_keys.copy(dimension).hint("merge"), [key, PART], how
    ).drop(PART)


def _compute_range_boundaries(facts: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sample each key's range boundaries in ``sort_cols``, about one per ``ROWS_PER_PART`` rows."""
    key, *secondary_cols = sort_cols
    sample_df = facts.where(xxhash64(*sort_cols) % ROWS_PER_PART == 0).orderBy(
        xxhash64(*sort_cols)
    )
    capped_df = sample_df.limit(4 * get_shuffle_partitions(facts.sparkSession))
    boundaries_df = capped_df.groupBy(key).agg(
        collect_set(struct(*secondary_cols)).alias("_borders")
    )
    return materialize(boundaries_df, "borders")


def ordered_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    sort_cols: Sequence[str],
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension on the first of ``sort_cols`` and sort them, in one shuffle.

    The result is range-partitioned, sorted and deduplicated by ``sort_cols``. Each dimension row is
    shuffled once and sorted ahead of its facts. A skewed key's facts are split into ranges that
    each get a copy of that row; ``count_on`` is a cheaper DataFrame to sample the boundaries from.
    """
    key, *secondary_cols = sort_cols
    sort_key = struct(*secondary_cols)
    zero = lit(0)
    boundaries_df = broadcast(
        _compute_range_boundaries(facts if count_on is None else count_on, sort_cols)
    )
    range_index = array_size(
        F.filter("_borders", lambda boundary: boundary <= sort_key)
    )
    bucketed_df = facts.join(boundaries_df, key, "left").withColumn(
        PART, coalesce(range_index, zero)
    )
    replicated_df = dimension.join(boundaries_df, key, "left").select(
        key,
        struct(*dimension.drop(key).columns).alias("_details"),
        explode(sequence(zero, coalesce(array_size("_borders"), zero))).alias(PART),
    )
    combined_df = bucketed_df.drop("_borders").unionByName(
        replicated_df, allowMissingColumns=True
    )
    partitioned_df = combined_df.where(isnotnull(key)).repartitionByRange(key, PART)

    is_fact = isnull("_details")
    window = Window.partitionBy(key, PART).orderBy("_is_fact", *secondary_cols)
    tagged_df = partitioned_df.withColumns(
        {"_is_fact": is_fact, "_place": when(is_fact, sort_key)}
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enriched_df = tagged_df.withColumns(
        {
            "_found": first("_details").over(running_window),
            "_previous": lag("_place").over(window),
        }
    )
    is_first_occurrence = col("_is_fact") & ~col("_place").eqNullSafe(col("_previous"))
    return enriched_df.where(is_first_occurrence & isnotnull("_found")).select(
        *facts.columns, "_found.*"
    )


def join_to_summary(
    facts: DataFrame,
    summary_df: DataFrame,
    key: str,
    spread_by: str,
    counted_in: str,
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join facts back to their materialized summary, which has one row per ``key`` with its count.

    Skewed keys are detected from the ``counted_in`` column, avoiding another pass over the facts,
    and salted by ``spread_by``. If the summary is not materialized, pass a materialized DataFrame
    with the counts as ``count_on``.
    """
    max_buckets = 4 * get_shuffle_partitions(facts.sparkSession)
    counts_df = summary_df if count_on is None else count_on
    skewed_keys = SkewedKeys(counts_df, [key], ROWS_PER_PART, max_buckets, counted_in)
    if not skewed_keys:
        return facts.join(summary_df, key)
    salted_df = skewed_keys.split(facts, spread_by).drop(PARTS)
    return salted_df.join(skewed_keys.copy(summary_df), [key, PART]).drop(PART)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A small Parquet file often has just one or two row groups, and only one task can read each.
    Inputs that are already parallel, or too small to justify a shuffle, are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if not _TINY_BYTES <= size_bytes <= _SURELY_PARALLEL_BYTES:
        return df
    if size_bytes > _ONE_SPLIT_BYTES:
        non_empty_partitions = df.select(spark_partition_id()).distinct().count()
        if 2 * non_empty_partitions > num_cores:
            return df
    return df.repartition(min(num_cores, size_bytes // _TINY_BYTES))
