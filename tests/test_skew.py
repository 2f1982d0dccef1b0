"""Test joins and aggregations on skewed data, where one key accounts for a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, when

from tallyhouse.operators import skew
from tallyhouse.operators.keys import last_per_key
from tallyhouse.operators.skew import (
    SkewedKeys,
    join_to_summary,
    fits_broadcast,
    lookup_join,
)
from tallyhouse.session import get_broadcast_threshold, estimate_size_bytes
from tests.support import (
    largest_partition_share,
    get_query_plan,
    rows,
    collect_rows,
    count_shuffles,
)


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 100)


@pytest.fixture(scope="module")
def facts(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 400)
    return spark.range(9000).withColumn("key", key)


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.range(300).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, dimension, how, either_join):
    joined_df = lookup_join(facts, dimension, "key", "id", how)
    assert rows(joined_df) == rows(facts.join(dimension, "key", how))


def test_lookup_join_avoids_shuffle_for_small_dimension(facts, dimension):
    assert count_shuffles(lookup_join(facts, dimension, "key", "id")) == 0


def test_lookup_join_salts_skewed_keys_when_dimension_cannot_be_broadcast(
    facts, dimension, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    assert largest_partition_share(facts.join(dimension, "key", "left")) > 1 / 3
    salted_df = lookup_join(facts, dimension, "key", "id", "left")
    assert largest_partition_share(salted_df) < 1 / 4


def test_skewed_keys_over_the_limit_are_still_joined(
    facts, dimension, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_PART", 2)
    joined_df = lookup_join(facts, dimension, "key", "id")
    assert rows(joined_df) == rows(facts.join(dimension, "key"))


@pytest.mark.parametrize("rows_per_part", [100, 10_000])
def test_join_to_summary_salts_skewed_keys(
    facts, configure, monkeypatch, rows_per_part
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "ROWS_PER_PART", rows_per_part)
    summary_df = facts.groupBy("key").count()
    joined_df = join_to_summary(facts, summary_df, "key", "id", "count")
    assert rows(joined_df) == rows(facts.join(summary_df, "key"))
    assert (largest_partition_share(joined_df) < 1 / 4) == (rows_per_part == 100)


def test_skewed_keys_include_null(facts):
    assert dict(rows(facts.groupBy("key").count().where("count > 1000"))) == {
        None: 3000,
        7: 3008,
    }
    keys_df = facts.select("key").distinct().where("key IS NULL OR key IN (7, 8)")
    assert rows(SkewedKeys(facts, ["key"], 1000).count_parts(keys_df)) == [
        (None, 3),
        (7, 4),
        (8, 1),
    ]
    assert not SkewedKeys(facts, ["key"], 3008)


def test_fits_broadcast_measures_size_when_estimate_exceeds_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 5000)
    text_df = spark.range(1000).withColumns(
        {"text": lit("x" * 100), "list": array("id")}
    )
    assert fits_broadcast(text_df.where("id < 10"))
    assert not fits_broadcast(text_df.where("id < 100"))


def test_lookup_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, dimension, "key", "id", "full")


def test_small_input_is_repartitioned_only_when_read_parallelism_is_low(
    spark, monkeypatch, tmp_path
):
    def write_and_read(num_rows, num_files):
        path = str(tmp_path / f"{num_rows}_{num_files}")
        spark.range(num_rows, numPartitions=num_files).write.parquet(path)
        return spark.read.parquet(path)

    monkeypatch.setattr(skew, "_ONE_SPLIT_BYTES", 0)
    cores = spark.sparkContext.defaultParallelism
    assert count_shuffles(skew.repartition_small_input(write_and_read(10, 1))) == 0
    assert count_shuffles(skew.repartition_small_input(write_and_read(100_000, 1))) == (
        cores > 1
    )
    assert (
        count_shuffles(skew.repartition_small_input(write_and_read(100_000, cores)))
        == 0
    )


def test_last_per_key_partially_deduplicates_before_shuffle(facts):
    assert "row_number(), 1, Partial" in get_query_plan(
        last_per_key(facts, ["key"], "id")
    )


def test_dimension_that_is_small_only_on_disk_is_not_broadcast(
    spark, facts, output, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 100_000)
    text = lit("one long description, shared by all. " * 2000).alias("text")
    spark.range(300, numPartitions=1).select(
        col("id").alias("key"), text
    ).write.parquet(output)
    dimension_df = spark.read.parquet(output)
    assert estimate_size_bytes(dimension_df) < get_broadcast_threshold(spark) / 100

    length_df = lookup_join(facts, dimension_df, "key", "id").select(
        F.sum(octet_length("text"))
    )
    length_df.collect()
    assert "isFinalPlan=true" in get_query_plan(
        length_df
    ) and "Broadcast" not in get_query_plan(length_df)


def test_dimension_size_is_cached_across_joins(spark, facts, monkeypatch):
    dimension_df = spark.range(5)
    lookup_join(facts, dimension_df, "key", "id", dimension_key="id")
    monkeypatch.delattr(skew, "row_bytes")
    assert lookup_join(facts, dimension_df, "key", "id", dimension_key="id").count() > 0


def test_ordered_lookup_join_sorts_and_balances_partitions_in_one_shuffle(
    facts, dimension, configure
):
    configure("spark.sql.adaptive.enabled", False)
    duplicated_dfs = facts.union(facts), dimension.union(dimension)
    joined_df = skew.ordered_lookup_join(*duplicated_dfs, ["key", "id"]).select(
        "key", "id", "value"
    )
    assert count_shuffles(joined_df) == 1
    assert collect_rows(joined_df) == rows(facts.join(dimension, "key"))
    assert largest_partition_share(joined_df) < 1 / 3


def test_splits_fit_broadcast_threshold_and_contain_each_row_once(dimension, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 4000)
    first_df, second_df = skew.split_for_broadcast(dimension, "key", 2)
    assert fits_broadcast(first_df) and fits_broadcast(second_df)
    assert rows(first_df.union(second_df)) == rows(dimension)
    assert skew.split_for_broadcast(dimension, "key", 1) == []
