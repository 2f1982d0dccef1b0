"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyhouse.session import create_local_df


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: str) -> list[list[str]]:
    """Return the lines of each part file in a Spark output directory."""
    files = sorted(Path(output_dir).glob("part-*"))
    return [file.read_bytes().decode().split("\n")[:-1] for file in files]


def create_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return create_local_df(spark, enumerate(lines), "src_pos bigint, line string")


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    return (1, value)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, nulls first."""
    return sorted(records, key=_sort_key)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    return sort_rows(collect_rows(result))


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, preserving the DataFrame's row order."""
    return df.toArrow()[name].to_pylist()


def assert_close(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in order, with floats within a relative or absolute ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=tolerance, abs=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(actual_row) == approx_row


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffles(df: DataFrame) -> int:
    return get_query_plan(df).count(") Exchange\n")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts rows each time they are read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def largest_partition_share(df: DataFrame) -> float:
    sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection
