"""Streaming sinks that write to stored tables.

Every streaming job takes a ``store`` and an ``interval``. Without an interval, it processes all
available data and stops. With a trigger interval such as ``"1 minute"``, it keeps running. The
checkpoint is stored next to the table, so a job restarted on the same store resumes from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.schemas import Table
from tallyhouse.session import cached, bind_to_session, clone_session
from tallyhouse.sources.keyed import KeyedTable

BatchWriter = Callable[[KeyedTable, DataFrame, int], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamingJob(NamedTuple):
    """A job's streaming queries and a function that reads its current output."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def alongside(self, other: StreamingJob) -> StreamingJob:
        """Combine this job with a side-output job so that they terminate and fail together."""
        return self._replace(queries=self.queries + other.queries)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def finish(self) -> DataFrame:
        """Await termination and return the job's output. If any query fails, all are stopped."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()


def _start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_path}_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append(
    df: DataFrame,
    store: str,
    name: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingJob:
    """Start a query that appends each row exactly once as Parquet under ``<store>/<name>``."""
    path = f"{store.rstrip('/')}/{name}"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    reader = df.sparkSession.read.schema(df.schema)
    return StreamingJob((_start(writer, path, interval),), lambda: reader.parquet(path))


def upsert_batch(stored: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch as is. A batch replayed after a restart rewrites the same rows."""
    with cached(batch):
        stored.upsert(batch)


def add_stored_totals(stored: KeyedTable, batch_totals: DataFrame) -> DataFrame:
    """Add the stored totals to a micro-batch's per-key totals, returning only the batch's keys."""
    key = stored.table.key
    existing_totals = stored.read(missing_ok=True).select(batch_totals.columns)
    combined_df = batch_totals.withColumn("_arrived", lit(True)).unionByName(
        existing_totals, allowMissingColumns=True
    )
    totals = combined_df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in batch_totals.columns if name not in key),
        bool_or("_arrived").alias("_arrived"),
    )
    return totals.where("_arrived").drop("_arrived")


def make_idempotent_writer(
    merge_batch: Callable[[KeyedTable, DataFrame, str], None],
) -> BatchWriter:
    """Wrap ``merge_batch``, which must commit the label it is given, in an idempotent writer.

    The label identifies the query and the micro-batch, so replayed batches are skipped. A query
    with a new checkpoint cannot tell which data was already merged, so the writer raises an error
    if another query has written to the table.
    """

    def write_batch(stored: KeyedTable, batch: DataFrame, batch_id: int) -> None:
        query_id = stored.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        query_prefix = f"stream_{query_id.replace('-', '')}"
        committed_labels = stored.labels()
        if not all(label.startswith(query_prefix) for label in committed_labels):
            raise RuntimeError(
                f"Another query has filled {stored.path}; restore its checkpoint"
            )
        if (label := f"{query_prefix}_batch_{batch_id}") not in committed_labels:
            merge_batch(stored, batch, label)

    return write_batch


def start_table_sink(
    df: DataFrame,
    store: str,
    table: Table,
    interval: str | None = None,
    write_batch: BatchWriter = upsert_batch,
) -> StreamingJob:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    Keys are never evicted from the state, so it is kept off-heap in RocksDB unless the session
    configures its own state store provider.
    """
    spark = df.sparkSession
    stored = KeyedTable(spark, store, table)
    settings = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    }
    df = bind_to_session(df, clone_session(spark, settings))
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(stored, batch, batch_id)
    )
    return StreamingJob(
        (_start(writer, stored.path, interval),), lambda: stored.read(missing_ok=True)
    )
