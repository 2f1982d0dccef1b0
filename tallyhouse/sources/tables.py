"""Readers for Parquet inputs that always apply the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import Table


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or directory using the schema of ``table``."""
    return spark.read.schema(table.schema).parquet(path)


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, table), table)
