"""Test exactly-once stream processing across stops, restarts and replayed batches."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.folders import Folder
from tallyhouse.operators.latency import aggregate_by_minute
from tallyhouse.operators.linalg.regression import fit_linear_regression_by_key
from tallyhouse.operators.words import word_count
from tallyhouse.session import create_local_df
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.records import parse_measurements
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import read_all_versions
from tallyhouse.streaming import aggregates, retail
from tallyhouse.streaming.arrivals import replay, stream_lines, stream_parquet
from tests.small_export import SMALL_EXPORT
from tests.support import assert_close, column, rows, write_file


def uncommit_first_batch(store_path):
    """Delete checkpoint commit files to simulate a crash between writing and committing batch 0."""
    commit_files = list(Path(store_path).glob("*_checkpoint/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_export_files_are_ingested_exactly_once_including_rejects(
    spark, tmp_path, output
):
    def ingest():
        stream = stream_lines(spark, str(tmp_path / "arrivals"))
        return retail.ingest_export_stream(stream, output).finish()

    write_file(tmp_path / "arrivals" / "1.csv", SMALL_EXPORT[:4])
    ingest()
    uncommit_first_batch(output)
    # The last line is a synthetic malformed record.
    write_file(tmp_path / "arrivals" / "2.csv", [*SMALL_EXPORT[4:], "507,A1"])
    stored_df = ingest()

    assert dict(rows(stored_df.groupBy("outcome").count())) == {
        "kept": 5,
        "malformed": 1,
        "missing_customer": 1,
        "price_not_positive": 1,
        "quantity_not_positive": 1,
    }
    assert column(stored_df.where("line IS NOT NULL"), "line") == ["507,A1"]


def test_malformed_readings_are_quarantined_without_failing_stream(
    spark, configure, tmp_path, output
):
    configure("spark.sql.shuffle.partitions", 2)
    write_file(
        tmp_path / "arrivals" / "1", ["a made-up broken line", "1990\t8\t10\t0.5"]
    )
    lines_df = stream_lines(spark, str(tmp_path / "arrivals"))
    averages_df = aggregates.maintain_monthly_temperatures(
        lines_df, output, 0.25
    ).finish()
    assert rows(averages_df) == [(1990, 8, 1, 10.0)]
    quarantine_df = read_all_versions(
        spark, f"{output}/{aggregates.MALFORMED_READINGS}"
    )
    assert column(quarantine_df, "line") == ["a made-up broken line"]


def test_input_is_read_once_for_averages_and_quarantine(spark, tmp_path, output):
    write_file(
        tmp_path / "arrivals" / "1", ["a made-up broken line", "1990\t8\t10\t0.5"]
    )
    lines_df = stream_lines(spark, str(tmp_path / "arrivals"))
    stream = aggregates.maintain_monthly_temperatures(lines_df, output, 0.25)
    stream.finish()
    batches = [
        progress for query in stream.queries for progress in query.recentProgress
    ]
    assert sum(batch.numInputRows for batch in batches) == 2


@pytest.mark.parametrize(
    "uncommitted", [aggregates.MALFORMED_READINGS, aggregates.MONTHLY_TEMPERATURES.name]
)
def test_failure_before_either_commit_does_not_duplicate_valid_or_malformed_readings(
    spark, tmp_path, output, monkeypatch, uncommitted
):
    original_create_marker = Folder.create_marker

    def fail_before_commit(folder, name):
        if folder.path.endswith(f"/{uncommitted}/_commits"):
            raise InterruptedError("stopped")
        original_create_marker(folder, name)

    def run_stream():
        lines_df = stream_lines(spark, str(tmp_path / "arrivals"))
        return aggregates.maintain_monthly_temperatures(lines_df, output, 0.25).finish()

    write_file(
        tmp_path / "arrivals" / "1", ["a made-up broken line", "1990\t8\t10\t0.5"] * 2
    )
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_marker", fail_before_commit)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stream()

    assert rows(run_stream()) == [(1990, 8, 2, 10.0)]
    quarantine_df = read_all_versions(
        spark, f"{output}/{aggregates.MALFORMED_READINGS}"
    )
    assert column(quarantine_df, "line") == ["a made-up broken line"] * 2


def test_streaming_model_coefficients_are_null_until_fit_is_unique(
    spark, tmp_path, output
):
    schema = schemas.REGRESSION_SAMPLES.schema
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    samples_df = stream_parquet(spark, str(input_dir), schema)
    stream = aggregates.maintain_linear_model(
        samples_df, output, 2, interval="100 milliseconds"
    )

    def add_sample_and_read_model(x, y):
        sample_df = create_local_df(spark, [(0, 0, [1.0, x], y)], schema)
        sample_df.write.mode("append").parquet(str(input_dir))
        stream.queries[0].processAllAvailable()
        return rows(stream.read())

    try:
        assert add_sample_and_read_model(1.0, 3.0) == [(0, None, 1), (1, None, 1)]
        assert_close(add_sample_and_read_model(2.0, 5.0), [(0, 1.0, 2), (1, 2.0, 2)])
    finally:
        stream.stop()


def test_failed_batch_raises_and_is_reprocessed_on_restart(
    spark, data_dir, output, monkeypatch
):
    lines_df = read_table(spark, data_dir, schemas.BOOK_LINES)
    input_dir = f"{output}_lines"
    lines_df.repartition(3).write.parquet(input_dir)
    original_upsert = KeyedTable.upsert

    def fail_after_first_upsert(table, batch, **options):
        if table.exists():
            raise InterruptedError("stopped")
        original_upsert(table, batch, **options)

    with replay(spark, input_dir, lines_df.schema) as source:
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", fail_after_first_upsert)
            with pytest.raises(StreamingQueryException, match="stopped"):
                aggregates.maintain_word_counts(source, output).finish()
        restarted_stream = aggregates.maintain_word_counts(source, output)

    assert rows(restarted_stream.finish()) == rows(word_count(lines_df))
    assert [
        progress.batchId for progress in restarted_stream.queries[0].recentProgress
    ] == [1, 2]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, output
):
    write_file(tmp_path / "arrivals" / "1", ["one two"])
    stream = aggregates.maintain_word_counts(
        stream_lines(spark, f"{tmp_path}/arrivals"), output
    )
    stream.finish()
    assert "rocksdb" in stream.queries[0].recentProgress[0].json
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
