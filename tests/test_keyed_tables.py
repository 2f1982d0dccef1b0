from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.schemas import DAILY_REVENUE, LONG, STRING, define_table
from tallyhouse.session import create_local_df
from tallyhouse.sources import keyed
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.versions import publish_version, read_latest_version
from tests.support import get_query_plan, rows, collect_rows, count_shuffles

NOTES = define_table("notes", ("id",), id=LONG, note=STRING)


@pytest.fixture(autouse=True)
def no_version_is_small(monkeypatch):
    """Disable the small-version threshold so upserts look up keys as they do for large tables."""
    monkeypatch.setattr(keyed, "SMALL_VERSION_BYTES", 0)


@pytest.fixture
def table(spark, output):
    return KeyedTable(spark, output, NOTES)


def notes(spark, *data):
    return create_local_df(spark, data, NOTES.schema)


def create_failing_notes_df(spark):
    """Return a DataFrame that raises on its last row, after the other rows have been written."""
    note = when(col("id") < 99, "half").otherwise(raise_error(lit("stopped")))
    return spark.range(100, numPartitions=4).withColumn("note", note)


def test_upsert_replaces_entire_row_for_matching_key(spark, table, either_join):
    table.upsert(notes(spark, (1, "a"), (2, "b"), (None, "c"), (4, "kept")))
    table.upsert(notes(spark, (2, None), (None, "d"), (3, "e")))
    assert rows(table.read()) == [
        (None, "d"),
        (1, "a"),
        (2, None),
        (3, "e"),
        (4, "kept"),
    ]
    table.upsert(notes(spark, (1, "f"), (3, "g")), cluster=False)
    assert rows(table.read()) == [
        (None, "d"),
        (1, "f"),
        (2, None),
        (3, "g"),
        (4, "kept"),
    ]


def test_upsert_keeps_row_with_highest_order_by_value_in_batch(spark, table):
    batch = create_local_df(
        spark, [(1, "new", 9), (1, "old", 3)], "id long, note string, at int"
    )
    table.upsert(batch, order_by="at")
    assert rows(table.read()) == [(1, "new")]


def test_upsert_overwrites_daily_revenue_unless_revenue_is_part_of_key(spark, output):
    composite_spec = DAILY_REVENUE._replace(
        name="both", key=("invoice_date", "daily_revenue")
    )
    for spec, expected_totals in [(DAILY_REVENUE, [14]), (composite_spec, [13, 14])]:
        table = KeyedTable(spark, output, spec)
        for total in (13, 14):
            table.upsert(
                create_local_df(
                    spark, [(date(2011, 11, 7), Decimal(total))], spec.schema
                )
            )
        assert [total for _, total in rows(table.read())] == expected_totals


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(notes(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(create_failing_notes_df(spark), label="doomed", cluster=False)
    assert rows(table.read()) == [(1, "a")]
    table.upsert(notes(spark, (2, "b")), label="next")
    assert rows(table.read()) == [(1, "a"), (2, "b")]
    assert table.labels() == ["next"]


def test_read_returns_snapshot_isolated_from_later_writes(spark, table):
    table.upsert(notes(spark, (1, "a")))
    snapshot_df = table.read()
    table.replace(notes(spark, (2, "b")))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, "a")], [(2, "b")])


def test_store_allows_special_characters_in_path_and_unrelated_files(spark, tmp_path):
    store = tmp_path / "shop, 100% é"
    table = KeyedTable(spark, f"{store}/", NOTES)
    table.upsert(notes(spark, (1, "a")))
    (store / "notes" / "read, me").touch()
    table.upsert(notes(spark, (2, "b")))
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_reading_missing_table_raises_unless_missing_ok(table):
    assert rows(table.read(missing_ok=True)) == []
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("cluster", [True, False])
def test_upsert_deduplicates_batch_by_key(spark, table, cluster):
    for batch in ([(1, "a"), (2, "b")], [(3, "c")], [(2, "d"), (4, "e")]):
        table.upsert(notes(spark, *batch * 3), cluster=cluster)
    assert rows(table.read()) == [(1, "a"), (2, "d"), (3, "c"), (4, "e")]


@pytest.mark.parametrize("newest_by", [None, "note"])
@pytest.mark.parametrize("changed", [1, 1000])
def test_read_after_upsert_pushes_down_filters_without_shuffle(
    spark, output, either_join, newest_by, changed
):
    table = KeyedTable(spark, output, NOTES._replace(newest_by=newest_by))
    table.upsert(spark.range(1000).withColumn("note", lit("a")))
    table.upsert(spark.range(changed).withColumn("note", lit("b")))
    updated_df = table.read().where("note = 'b'")
    assert count_shuffles(updated_df) == 0 and "EqualTo(note,b)" in get_query_plan(
        updated_df
    )
    assert (updated_df.count(), table.read().count()) == (changed, 1000)


def test_upsert_rewrites_only_files_with_matching_keys(spark, configure, table):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table.upsert(spark.range(0, 2000, 2).withColumn("note", lit("a")))
    files_before = set(table.read().inputFiles())
    table.upsert(notes(spark, (0, "changed"), (1001, "inserted"), (1999, "inserted")))
    assert len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)
    assert table.read().count() == 1002 and table.superseded() == []
    table.compact()
    assert table.read().count() == 1002 and len(table.superseded()) == 2


def test_upsert_sorted_merges_only_partially_overwritten_files(
    spark, table, monkeypatch, either_join
):
    def create_batch(start, end, note):
        return spark.range(start, end, numPartitions=4).withColumn("note", lit(note))

    with monkeypatch.context() as patch:
        patch.delattr(keyed, "upsert")
        table.upsert_sorted(create_batch(0, 40, "a"))
        table.upsert_sorted(create_batch(0, 40, "b"))
    files_before = set(table.read().inputFiles())
    table.upsert_sorted(create_batch(25, 50, "c"))
    assert rows(table.read()) == [(i, "bc"[i >= 25]) for i in range(50)]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_update_rewrites_each_matching_file_separately(spark, table):
    table.upsert_sorted(spark.range(40, numPartitions=4).withColumn("note", lit("a")))
    table.update(spark.range(5, 30, 10), lambda df: df.withColumn("note", lit("b")))
    paths = [urlparse(uri).path for uri in table.read().inputFiles()]
    assert sorted(collect_rows(pq.read_table(path)) for path in paths) == [
        [(10 * file_index + row, note) for row in range(10)]
        for file_index, note in enumerate("bbba")
    ]


def test_upsert_compacts_small_files(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_VERSION_BYTES", 10_000)
    for i in range(7):
        table.upsert(notes(spark, (i, "x")), label=f"batch_{i}")
    assert len(table.read().inputFiles()) == 1
    assert rows(table.read()) == [(i, "x") for i in range(7)]
    assert "batch_1" in table.labels()


def test_files_have_sorted_disjoint_key_ranges_and_split_skewed_leading_key(
    spark, configure, output
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    spec = define_table("lines", ("owner", "id"), owner=LONG, id=LONG)
    owner = when(col("id") % 2 == 0, 7).otherwise(col("id") % 50)
    table = KeyedTable(spark, output, spec)
    table.upsert(spark.range(8000).withColumn("owner", owner))

    paths = [urlparse(uri).path for uri in table.read().inputFiles()]
    rows_per_file = sorted(collect_rows(pq.read_table(path)) for path in paths)
    assert all(
        file_rows == sorted(file_rows) and len(file_rows) < 2000
        for file_rows in rows_per_file
    )
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(rows_per_file)
    )


def test_publish_version_replaces_output_only_on_success(spark, output):
    publish_version(notes(spark, (1, "first")), output)
    with pytest.raises(Exception, match="stopped"):
        publish_version(create_failing_notes_df(spark), output)
    assert rows(read_latest_version(spark, output)) == [(1, "first")]
    publish_version(notes(spark, (2, "second")), output)
    assert rows(read_latest_version(spark, output)) == [(2, "second")]
