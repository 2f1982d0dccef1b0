"""End-to-end tests for every CLI command on small synthetic inputs."""

from __future__ import annotations

import shlex
from datetime import datetime

import pytest

from tallyhouse.cli.main import main
from tallyhouse.schemas import CUSTOMER_CHANGES
from tallyhouse.session import create_local_df
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.quarantine import MalformedInputError
from tallyhouse.streaming import aggregates
from tests.small_export import SMALL_EXPORT
from tests.support import rows, write_file, read_output_lines


@pytest.fixture
def run(spark, configure, capsys, tmp_path):
    """Run a CLI command with ``~`` expanded to ``tmp_path`` and return the printed rows, sorted."""
    configure("spark.sql.shuffle.partitions", 2)

    def run_command(command):
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        printed = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return sorted(
            tuple(cell.strip() for cell in row.split("|")[1:-1]) for row in printed[1:]
        )

    return run_command


def test_text_commands(run, tmp_path):
    write_file(tmp_path / "text", ["a b, the B"])
    write_file(
        tmp_path / "readings", ["1990\t8\t10\t0.5", "1990\t8\t99\t0.1", "broken"]
    )
    write_file(tmp_path / "authors", ["1\tAda"])
    write_file(tmp_path / "books", ["1\t1999\tAlpha"])
    write_file(tmp_path / "matrix", ["r\t1;2"])
    write_file(tmp_path / "vector", ["3;4"])
    readings_args = "--inputs ~/readings --minimum-quality 0.25"

    assert run("count-words --inputs ~/text --output ~/1 --stop-words a the") == [
        ("b", "2")
    ]
    assert run(f"average-temperatures {readings_args} --output ~/2") == [
        ("1990", "8", "10.0")
    ]
    assert run(f"store-readings {readings_args} --output ~/3") == [
        ("0", "1990", "8", "10", "0.5")
    ]
    joined = run("join-books --authors ~/authors --books ~/books --output ~/4")
    assert joined == [("Ada", "Alpha", "1999")]
    assert run("nest-books --inputs ~/books --output ~/5") == [("1", "1")]
    assert run("nest-books --inputs ~/books --output ~/5 --in-segments") == [
        ("1", "0", "1")
    ]
    product = run("multiply-matrix --matrix ~/matrix --vector ~/vector --output ~/6")
    assert product == [("r", "11.0")]
    report = run("validate --measurements ~/readings --output ~/7")
    assert report == [("measurement_lines", "3", "1", "2")]
    with pytest.raises(MalformedInputError):
        run(f"average-temperatures {readings_args} --output ~/8 --strict")


def test_typed_export_commands(run, tmp_path):
    write_file(tmp_path / "export.csv", SMALL_EXPORT)
    assert run("ingest-export --inputs ~/export.csv --output ~/typed") == [
        ("false", "8")
    ]
    export_args = "--export ~/typed/000001/malformed=false"
    store_args = f"{export_args} --store ~/store"

    assert ("kept", "5") in run(f"sort-out-rejects {export_args} --output ~/sorted")
    run(f"build {export_args} --output ~/built --percent 40")
    run(f"build-series {export_args} --output ~/built --percents 40 --resume")
    wide_path = "~/built/cut_40/000001/customer_invoice_40"
    run(f"load-table --table customer_invoice --inputs {wide_path} --store ~/store")
    assert run(f"reprice {store_args}") == [("2011-11-07", "1", "13.000", "14.000")]
    assert ("2011-11-08", "7.000", "NULL") in run(f"reload-daily-revenue {store_args}")
    assert run(f"merge-products {store_args}") == [("inserted", "3")]
    assert run(f"merge-customers {store_args}") == [("inserted", "2")]
    run(f"upsert-lines {store_args}")
    run(f"upsert-lines {store_args}")
    assert len(run("compact --table keyed_lines --store ~/store")) == 2
    assert len(run("read-table --table keyed_lines --store ~/store --csv ~/lines")) == 7
    assert len(read_output_lines(str(tmp_path / "lines"))[0]) == 8
    with pytest.raises(ValueError, match="choose from product, "):
        run("read-table --table nothing --store ~/store")


def test_incremental_load_commands(spark, run, tmp_path):
    write_file(tmp_path / "export.csv", SMALL_EXPORT)
    change = (1, datetime(2013, 1, 1), 2, "new@shop.example", *[None] * 5)
    create_local_df(spark, [change], CUSTOMER_CHANGES.schema).write.parquet(
        f"{tmp_path}/changes"
    )

    assert len(run("load-exports --inputs ~/export.csv --output ~/typed")) == 8
    run("append-export --inputs ~/export.csv --store ~/store")
    run("refresh-customers --changes ~/changes --store ~/store")

    assert run("ask --question 1 --invoice-id 5 --store ~/store") == [
        ("new@shop.example",)
    ]
    assert run("reconcile --store ~/store") == []


def test_model_and_query_commands(run, data_dir):
    model_args = f"--samples {data_dir}/regression_samples.parquet --model ~/model"
    assert len(run(f"fit {model_args} --width 10")) == 10
    assert len(run(f"--show 3 predict {model_args} --output ~/predictions")) == 3
    assert (
        len(
            run(
                f"query --name star.invoice_email --data-dir {data_dir} --output ~/email"
            )
        )
        == 1
    )


def test_text_stream_commands(spark, run, tmp_path):
    write_file(tmp_path / "arrivals" / "1", ["1990\t8\t8\t1"])
    store = str(tmp_path / "store")
    for command in (
        "stream-words",
        "stream-temperatures --minimum-quality 0",
        "stream-export",
    ):
        run(f"{command} --folder ~/arrivals --store ~/store")
    assert ("8", 2) in rows(KeyedTable(spark, store, aggregates.WORD_COUNTS).read())
    monthly_df = KeyedTable(spark, store, aggregates.MONTHLY_TEMPERATURES).read()
    assert rows(monthly_df) == [(1990, 8, 1, 8.0, 8.0)]
    assert rows(spark.read.parquet(f"{store}/export_records").select("outcome")) == [
        ("malformed",)
    ]
