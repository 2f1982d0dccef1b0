"""File-based streaming sources."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse.folders import new_scratch_path
from tallyhouse.session import estimate_size_bytes, limit_shuffle_partitions

# Minimum input size per replay task, to avoid over-partitioning small tables.
REPLAY_BYTES_PER_TASK = 512 * 1024


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files arriving in a directory as rows of source ``file`` and ``line``."""
    text_df = _create_stream_reader(spark, files_per_batch).text(input_dir)
    return text_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


@contextmanager
def replay(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> Iterator[DataFrame]:
    """Replay a Parquet table as several micro-batches, to backfill or test a streaming job.

    A directory with enough files is streamed in place. Otherwise, the table is copied to a scratch
    directory as smaller files.

    A query's number of state partitions is fixed at startup and Spark cannot coalesce idle ones,
    so the partition count is capped by table size for queries started within the context.
    """
    reader = spark.read.schema(schema)
    source_df = reader.parquet(path)
    max_partitions = (
        estimate_size_bytes(source_df) // (batches * REPLAY_BYTES_PER_TASK) + 1
    )
    with limit_shuffle_partitions(spark, max_partitions) as num_partitions:
        if len(source_df.inputFiles()) < batches:
            path = f"{new_scratch_path(spark, 'replay')}/arrivals"
            rows_per_file = math.ceil(source_df.count() / (batches * num_partitions))
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
            source_df = reader.parquet(path)
        yield stream_parquet(
            spark, path, schema, max(1, len(source_df.inputFiles()) // batches)
        )
