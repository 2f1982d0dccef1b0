"""Streaming jobs, each run to completion by replaying a full table in micro-batches."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.conform import money_as_double
from tallyhouse.operators.retail.cleaning import OUTCOME_KEPT
from tallyhouse.queries.inputs import (
    FEATURES,
    MINIMUM_QUALITY,
    SHOP_INVOICES,
    new_output_path,
    read_shop_star,
)
from tallyhouse.queries.latency import SQL_REQUESTS
from tallyhouse.queries.retail_build import SQL_EXPORT_RECORDS
from tallyhouse.queries.shared_sql import (
    SQL_IS_SALE,
    SQL_SALES,
    SQL_SOLD_PRODUCTS,
    SQL_WIDE,
)
from tallyhouse.queries.text import SQL_MONTHLY_TEMPERATURES, WORD_COUNT_JOB_SQL
from tallyhouse.queries.wide import WIDE_STORE_LOAD_SQL
from tallyhouse.schemas import (
    DOCUMENTS,
    MEASUREMENT_LINES,
    QUERY_TIMINGS,
    REGRESSION_SAMPLES,
    RETAIL_CSV_LINES,
    RETAIL_LINES,
    Table,
)
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming import aggregates, retail
from tallyhouse.streaming.arrivals import replay


def _replay_table(
    spark: SparkSession, data_dir: str, table: Table
) -> AbstractContextManager[DataFrame]:
    return replay(spark, table_path(data_dir, table), table.schema)


def stream_retail_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV export as a stream and return the valid, typed records written."""
    with _replay_table(spark, data_dir, RETAIL_CSV_LINES) as lines:
        stream = retail.ingest_export_stream(lines, new_output_path(spark))
    valid_df = stream.finish().where(col("outcome") == OUTCOME_KEPT)
    return money_as_double(valid_df.select(RETAIL_LINES.schema.names))


STREAM_RETAIL_CSV_INGEST_SQL = f"""
    SELECT * EXCLUDE (malformed) REPLACE (price::DOUBLE AS price)
    FROM {SQL_EXPORT_RECORDS} WHERE {SQL_IS_SALE}
"""


def stream_product_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's price, units sold and revenue from raw retail lines."""
    with _replay_table(spark, data_dir, RETAIL_LINES) as raw_lines:
        stream = retail.maintain_product_sales(raw_lines, new_output_path(spark))
    return money_as_double(stream.finish())


STREAM_PRODUCT_ROLLUPS_SQL = f"""
    SELECT code, p.description, p.unit_price::DOUBLE AS unit_price,
           sum(quantity)::BIGINT AS total_quantity_sold,
           sum(quantity * p.unit_price)::DOUBLE AS total_revenue
    FROM {SQL_SALES} JOIN {SQL_SOLD_PRODUCTS} p ON code = stock_code GROUP BY ALL
"""


def stream_wide_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table by enriching and upserting a stream of invoice lines."""
    product, customer, _ = read_shop_star(spark, data_dir)
    with _replay_table(spark, data_dir, SHOP_INVOICES) as lines:
        stream = retail.maintain_wide_table(
            lines, customer, product, new_output_path(spark)
        )
    return money_as_double(stream.finish())


STREAM_WIDE_STORE_SQL = WIDE_STORE_LOAD_SQL


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily invoice line counts and revenue, including late-arriving data."""
    product, customer, _ = read_shop_star(spark, data_dir)
    with _replay_table(spark, data_dir, SHOP_INVOICES) as lines:
        stream = retail.maintain_daily_totals(
            lines, customer, product, new_output_path(spark)
        )
    return money_as_double(stream.finish())


STREAM_DAILY_REVENUE_SQL = f"""
    SELECT invoice_date::DATE AS invoice_date, count(*) AS line_count,
           sum(invoice_total)::DOUBLE AS daily_revenue
    FROM {SQL_WIDE} WHERE invoice_date IS NOT NULL GROUP BY ALL
"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts from a stream of documents."""
    with _replay_table(spark, data_dir, DOCUMENTS) as documents:
        stream = aggregates.maintain_word_counts(
            documents, new_output_path(spark), column="text"
        )
    return stream.finish()


STREAM_WORD_COUNT_SQL = WORD_COUNT_JOB_SQL


def stream_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly mean temperatures, including late-arriving readings."""
    with _replay_table(spark, data_dir, MEASUREMENT_LINES) as lines:
        stream = aggregates.maintain_monthly_temperatures(
            lines, new_output_path(spark), MINIMUM_QUALITY
        )
    return stream.finish()


STREAM_MONTHLY_TEMPERATURE_SQL = f"SELECT * FROM {SQL_MONTHLY_TEMPERATURES}"


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update load test request counts and latency per minute, model and instance."""
    with _replay_table(spark, data_dir, QUERY_TIMINGS) as timings:
        stream = aggregates.maintain_latency_windows(timings, new_output_path(spark))
    return stream.finish()


STREAM_LATENCY_WINDOWS_SQL = f"""
    SELECT date_trunc('minute', started_at) AS window_start, system_name, instance_name,
           count(*) AS requests, avg(ms) AS mean_ms, max(ms) AS max_ms
    FROM {SQL_REQUESTS} GROUP BY ALL
"""


def stream_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit a least-squares model to a stream of labelled samples."""
    with _replay_table(spark, data_dir, REGRESSION_SAMPLES) as samples:
        stream = aggregates.maintain_linear_model(
            samples, new_output_path(spark), FEATURES
        )
    return stream.finish()
