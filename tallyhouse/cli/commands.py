"""CLI command registry, with wrappers that read input paths for jobs that take DataFrames.

``export`` is the path to a typed Parquet export, such as the ``malformed=false`` partition written
by ``ingest-export``. ``product``, ``customer`` and ``invoice`` are CSV files with headers, such as
those written by the build commands.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyhouse import schemas
from tallyhouse.functions.contacts import DEFAULT_SEED
from tallyhouse.operators.retail.cleaning import clean_sales
from tallyhouse.operators.retail.suite import (
    QUESTION_NUMBERS,
    QuestionParams,
    run_star_question,
    run_wide_question,
    compare_questions,
)
from tallyhouse.plans import (
    merges,
    regression,
    relational,
    retail_append,
    retail_build,
    retail_ingest,
    text_jobs,
    wide_store,
)
from tallyhouse.session import create_local_df
from tallyhouse.sources.csv import read_csv, write_csv
from tallyhouse.sources.jdbc import BATCH_SIZE, Database
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.quarantine import QuarantinePolicy
from tallyhouse.sources.records import read_books, read_measurements
from tallyhouse.sources.tables import read_parquet
from tallyhouse.sources.text import Paths, read_lines
from tallyhouse.sources.versions import publish_version
from tallyhouse.streaming import aggregates, retail
from tallyhouse.streaming.arrivals import stream_lines, stream_parquet

_DEFAULT_QUESTIONS = QuestionParams()
_STORED_TABLES = (
    *schemas.RETAIL_TABLES,
    merges.KEYED_LINES,
    merges.KEYLESS_LINES,
    aggregates.WORD_COUNTS,
    aggregates.MONTHLY_TEMPERATURES,
    aggregates.LATENCY_WINDOWS,
    aggregates.LINEAR_MODEL,
    retail.PRODUCT_SALES,
    retail.DAILY_TOTALS,
)


def _get_table_by_name(name: str, choices: Sequence[schemas.Table]) -> schemas.Table:
    tables_by_name = {table.name: table for table in choices}
    if name not in tables_by_name:
        raise ValueError(
            f"Unknown table {name}; choose from {', '.join(tables_by_name)}"
        )
    return tables_by_name[name]


def _read_export(spark: SparkSession, export: str) -> DataFrame:
    return read_parquet(spark, export, schemas.RETAIL_LINES)


def store_readings(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    minimum_quality: float,
    strict: bool = False,
    readings_per_file: int | None = None,
) -> DataFrame:
    """Write temperature readings of sufficient quality to Parquet, grouped and sorted by month."""
    readings_df = read_measurements(
        spark, inputs, QuarantinePolicy.beside(output, None, strict)
    )
    return text_jobs.store_readings(
        readings_df, output, minimum_quality, readings_per_file
    )


def nest_books(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    strict: bool = False,
    in_segments: bool = False,
) -> DataFrame:
    """Group books by author and write them as sorted arrays."""
    books_df = read_books(spark, inputs, QuarantinePolicy.beside(output, None, strict))
    book_lists_df = text_jobs.write_book_lists(books_df, output, in_segments)
    return book_lists_df.withColumn("books", size("books"))


def validate(
    spark: SparkSession,
    output: str,
    measurements: Paths = (),
    authors: Paths = (),
    books: Paths = (),
    matrix: Paths = (),
    vectors: Paths = (),
    width: int | None = None,
) -> DataFrame:
    """Validate text inputs and write out the lines that would fail in strict mode."""
    paths_by_table = {
        schemas.MEASUREMENT_LINES.name: measurements,
        schemas.AUTHOR_LINES.name: authors,
        schemas.BOOK_LINES.name: books,
        schemas.MATRIX_LINES.name: matrix,
        schemas.VECTOR_LINES.name: vectors,
    }
    input_dfs = {
        name: read_lines(spark, paths)
        for name, paths in paths_by_table.items()
        if paths
    }
    return text_jobs.validate_inputs(input_dfs, output, width)


def ingest_export(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Parse CSV export files into a typed table, quarantining malformed records."""
    records_df = retail_ingest.ingest_export_files(spark, inputs, output)
    return records_df.groupBy("malformed").count()


def sort_out_rejects(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Write each export row, classified as kept or by the cleaning rule that rejects it."""
    return retail_ingest.sort_out_rejects(_read_export(spark, export), output)


def check_star(
    spark: SparkSession, product: Paths, customer: Paths, invoice: Paths, output: str
) -> DataFrame:
    """Write the keys of star schema rows that would be dropped by joins and rollups."""
    star = relational.read_star_csv(spark, product, customer, invoice)
    return relational.check_star(star, output)


def load_database(
    spark: SparkSession,
    product: Paths,
    customer: Paths,
    invoice: Paths,
    url: str,
    properties_file: str | None = None,
    batch_size: int = BATCH_SIZE,
    max_connections: int = Database.max_connections,
) -> DataFrame:
    """Load the star schema into a relational database, writing each table atomically.

    Put the user and password in ``properties_file``, a JSON object of JDBC properties, to keep
    them out of process listings.
    """
    properties = (
        json.loads(Path(properties_file).read_text()) if properties_file else {}
    )
    database = Database(url, properties, max_connections)
    relational.load_star_csv(spark, product, customer, invoice, database, batch_size)
    return relational.audit_values(relational.read_star(spark, database))


def load_store(
    spark: SparkSession, product: Paths, customer: Paths, invoice: Paths, store: str
) -> None:
    """Build the wide table and its three rollups from the star schema and load them into a store."""
    wide_store.load_wide_model(
        relational.read_star_csv(spark, product, customer, invoice), store
    )


def load_table(spark: SparkSession, table: str, inputs: Paths, store: str) -> None:
    """Upsert CSV files into one table of a store."""
    wide_store.load_csv(
        spark, inputs, store, _get_table_by_name(table, schemas.RETAIL_TABLES)
    )


def read_table(
    spark: SparkSession, table: str, store: str, csv: str | None = None
) -> DataFrame:
    """Read the current snapshot of a stored table and optionally export it to a CSV directory."""
    df = KeyedTable(spark, store, _get_table_by_name(table, _STORED_TABLES)).read()
    if csv:
        write_csv(df, csv)
    return df


def compact(spark: SparkSession, table: str, store: str) -> DataFrame:
    """Compact a stored table into a single version and list the superseded directories."""
    keyed_table = KeyedTable(spark, store, _get_table_by_name(table, _STORED_TABLES))
    keyed_table.compact()
    return create_local_df(spark, zip(keyed_table.superseded()), "superseded string")


def ask(
    spark: SparkSession,
    question: int | None = None,
    store: str | None = None,
    product: Paths = (),
    customer: Paths = (),
    invoice: Paths = (),
    invoice_id: int = _DEFAULT_QUESTIONS.invoice_id,
    customer_id: int = _DEFAULT_QUESTIONS.customer_id,
    start: datetime = _DEFAULT_QUESTIONS.start,
    end: datetime = _DEFAULT_QUESTIONS.end,
    top: int = _DEFAULT_QUESTIONS.top,
    postcode: str = _DEFAULT_QUESTIONS.postcode,
) -> DataFrame:
    """Run one of the ten questions on a store or the star schema, or compare both on all ten."""
    params = QuestionParams(invoice_id, customer_id, start, end, top, postcode)
    has_star = bool(product and customer and invoice)
    star = (
        relational.read_star_csv(spark, product, customer, invoice)
        if has_star
        else None
    )
    model = wide_store.read_wide_model(spark, store) if store else None
    if star and model and question is None:
        return compare_questions(star, model, params)
    if question not in QUESTION_NUMBERS or bool(star) == bool(model):
        raise ValueError(
            "Give a question (1 to 10) and one model, or both models and no question"
        )
    return (
        run_star_question(star, question, params)
        if star
        else run_wide_question(model, question, params)
    )


def upsert_lines(spark: SparkSession, export: str, store: str) -> None:
    """Upsert a batch of export rows into the store's keyed line item table."""
    merges.apply_lines(_read_export(spark, export), store)


def merge_products(spark: SparkSession, export: str, store: str) -> DataFrame:
    """Upsert products from an export into the stored product table."""
    merged_df = merges.merge_products(clean_sales(_read_export(spark, export)), store)
    return merged_df.groupBy("action").count()


def merge_customers(
    spark: SparkSession, export: str, store: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Insert new customers from an export into the stored customer table."""
    merged_df = merges.merge_customers(
        clean_sales(_read_export(spark, export)), store, seed
    )
    return merged_df.groupBy("action").count()


def reload_daily_revenue(spark: SparkSession, export: str, store: str) -> DataFrame:
    """Recompute and overwrite the stored daily revenue for the dates in an export."""
    return merges.reload_daily_revenue(clean_sales(_read_export(spark, export)), store)


def reprice(spark: SparkSession, export: str, store: str) -> DataFrame:
    """Apply price increases from an export to the stored wide table and its revenue rollups."""
    return wide_store.reprice_store(clean_sales(_read_export(spark, export)), store)


def refresh_customers(spark: SparkSession, changes: str, store: str) -> None:
    """Apply customer updates from Parquet files to the stored wide table."""
    wide_store.refresh_customers(
        read_parquet(spark, changes, schemas.CUSTOMER_CHANGES), store
    )


def predict(spark: SparkSession, samples: str, model: str, output: str) -> DataFrame:
    """Score samples with a saved linear model and write the predictions."""
    return publish_version(regression.apply_model(spark, samples, model), output)


def stream_words(
    spark: SparkSession, folder: str, store: str, interval: str | None = None
) -> None:
    """Incrementally update word counts as text files arrive in a directory."""
    aggregates.maintain_word_counts(
        stream_lines(spark, folder), store, interval
    ).finish()


def stream_temperatures(
    spark: SparkSession,
    folder: str,
    store: str,
    minimum_quality: float,
    interval: str | None = None,
) -> None:
    """Incrementally update monthly temperatures as measurement files arrive in a directory."""
    lines_df = stream_lines(spark, folder)
    aggregates.maintain_monthly_temperatures(
        lines_df, store, minimum_quality, interval
    ).finish()


def stream_latency(
    spark: SparkSession, folder: str, store: str, interval: str | None = None
) -> None:
    """Incrementally update per-minute latency from a directory of Parquet request timings."""
    timings_df = stream_parquet(spark, folder, schemas.QUERY_TIMINGS.schema)
    aggregates.maintain_latency_windows(timings_df, store, interval).finish()


def stream_model(
    spark: SparkSession,
    folder: str,
    store: str,
    width: int,
    interval: str | None = None,
) -> None:
    """Incrementally update a linear model as Parquet sample files arrive in a directory."""
    samples_df = stream_parquet(spark, folder, schemas.REGRESSION_SAMPLES.schema)
    aggregates.maintain_linear_model(samples_df, store, width, interval).finish()


def stream_export(
    spark: SparkSession, folder: str, store: str, interval: str | None = None
) -> None:
    """Parse and clean CSV export files as they arrive in a directory."""
    retail.ingest_export_stream(stream_lines(spark, folder), store, interval).finish()


def stream_product_sales(
    spark: SparkSession, folder: str, store: str, interval: str | None = None
) -> None:
    """Incrementally update per-product price, units and revenue from a stream of typed exports."""
    raw_df = stream_parquet(spark, folder, schemas.RETAIL_LINES.schema)
    retail.maintain_product_sales(raw_df, store, interval).finish()


def stream_invoices(
    spark: SparkSession,
    folder: str,
    product: Paths,
    customer: Paths,
    store: str,
    interval: str | None = None,
) -> None:
    """Incrementally update the wide table and daily totals from streamed Parquet invoice lines."""
    input_dfs = (
        stream_parquet(spark, folder, schemas.INVOICE.schema),
        read_csv(spark, customer, schemas.CUSTOMER.schema),
        read_csv(spark, product, schemas.PRODUCT.schema),
    )
    wide_stream = retail.maintain_wide_table(*input_dfs, store, interval)
    wide_stream.alongside(
        retail.maintain_daily_totals(*input_dfs, store, interval)
    ).finish()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query, such as ``star.top_customers``, on a directory of Parquet tables."""
    module_name, _, function_name = name.rpartition(".")
    query_fn = getattr(
        importlib.import_module(f"tallyhouse.queries.{module_name}"), function_name
    )
    result_df = query_fn(spark, data_dir)
    return publish_version(result_df, output) if output else result_df


COMMANDS = {
    "count-words": text_jobs.count_words,
    "average-temperatures": text_jobs.average_temperatures,
    "store-readings": store_readings,
    "join-books": text_jobs.join_books,
    "nest-books": nest_books,
    "multiply-matrix": text_jobs.multiply_matrix,
    "validate": validate,
    "fit": regression.fit_model,
    "predict": predict,
    "ingest-export": ingest_export,
    "load-exports": retail_ingest.load_exports,
    "sort-out-rejects": sort_out_rejects,
    "build": retail_build.build_from_parquet,
    "build-from-csv": retail_build.build_from_csv,
    "build-series": retail_build.build_scale_series,
    "append-export": retail_append.append_csv_export,
    "check-star": check_star,
    "load-database": load_database,
    "load-build": wide_store.load_build,
    "load-store": load_store,
    "load-table": load_table,
    "read-table": read_table,
    "compact": compact,
    "ask": ask,
    "upsert-lines": upsert_lines,
    "merge-products": merge_products,
    "merge-customers": merge_customers,
    "reload-daily-revenue": reload_daily_revenue,
    "reprice": reprice,
    "refresh-customers": refresh_customers,
    "reconcile": wide_store.reconcile_store,
    "stream-words": stream_words,
    "stream-temperatures": stream_temperatures,
    "stream-latency": stream_latency,
    "stream-model": stream_model,
    "stream-export": stream_export,
    "stream-product-sales": stream_product_sales,
    "stream-invoices": stream_invoices,
    "query": query,
}
