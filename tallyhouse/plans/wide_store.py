"""Load, update and reconcile the wide model, stored as four keyed tables in one store.

Every load is an idempotent upsert by key, so reruns and restarts never create duplicate rows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.folders import materialize, temporary_scratch
from tallyhouse.operators.retail.star import StarSchema, build_product_dimension
from tallyhouse.operators.retail.suite import QuestionParams, compare_questions
from tallyhouse.operators.retail.wide import (
    Rollups,
    WideModel,
    denormalize,
    get_latest_customer_details,
    apply_price_increases,
    reconcile_rollups,
    summarize_repricing_by_day,
    rollups,
    apply_customer_changes,
)
from tallyhouse.plans.retail_build import built_folders
from tallyhouse.schemas import (
    CUSTOMER_INVOICE,
    ROLLUP_TABLES,
    STRING,
    TOTAL,
    WIDE_TABLES,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv import read_csv
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.text import Paths


def upsert_keyed_table(
    rows: DataFrame, store: str, table: Table, order_by: str | None = None
) -> DataFrame:
    """Upsert rows into a keyed table, creating it if needed, and return the updated table."""
    target = KeyedTable(rows.sparkSession, store, table)
    target.upsert(rows, order_by)
    return target.read()


def load_csv(spark: SparkSession, inputs: Paths, store: str, table: Table) -> DataFrame:
    """Load one of the four tables from CSV files, keeping the last row for each key."""
    rows = read_csv(spark, inputs, table.schema, keep_order=True)
    return upsert_keyed_table(rows, store, table, order_by="src_pos")


def load_build(
    spark: SparkSession, build: str, store: str, percent: int = 100
) -> WideModel:
    """Load the wide table and its rollups into a store from the CSV files of a retail build."""
    table_paths = built_folders(spark, build, percent)
    load_tasks = [
        partial(load_csv, spark, table_paths[table.name], store, table)
        for table in WIDE_TABLES
    ]
    return WideModel._make(run_concurrently(spark, load_tasks))


@temporary_scratch()
def load_wide_table(star: StarSchema, store: str) -> DataFrame:
    """Denormalize the star schema into ``customer_invoice``, keyed and sorted by customer first."""
    product, customer, invoice = star
    wide_table = KeyedTable(invoice.sparkSession, store, CUSTOMER_INVOICE)
    wide_table.upsert_sorted(denormalize(invoice, customer, product, in_key_order=True))
    return wide_table.read()


def write_rollups(rollup_dfs: Rollups, store: str) -> Rollups:
    """Upsert the three rollups. Each is keyed by day or product only, so totals are overwritten."""
    upsert_tasks = [
        partial(upsert_keyed_table, df, store, table)
        for df, table in zip(rollup_dfs, ROLLUP_TABLES)
    ]
    return Rollups._make(
        run_concurrently(rollup_dfs.daily_revenue.sparkSession, upsert_tasks)
    )


@temporary_scratch()
def refresh_rollups(spark: SparkSession, store: str) -> Rollups:
    """Recompute the three rollups from the stored wide table, overwrite them and read them back."""
    rollup_dfs = rollups(KeyedTable(spark, store, CUSTOMER_INVOICE).read())
    targets = [KeyedTable(spark, store, table) for table in ROLLUP_TABLES]
    run_concurrently(
        spark, [partial(table.replace, df) for table, df in zip(targets, rollup_dfs)]
    )
    return Rollups._make(table.read() for table in targets)


def load_wide_model(star: StarSchema, store: str) -> None:
    """Load the wide table from the star schema, then refresh the rollups from the stored table."""
    load_wide_table(star, store)
    refresh_rollups(star.invoice.sparkSession, store)


def read_wide_model(spark: SparkSession, store: str) -> WideModel:
    """Read the current version of all four tables from the store."""
    return WideModel._make(
        KeyedTable(spark, store, table).read() for table in WIDE_TABLES
    )


def union_rollups(rollup_dfs: Rollups) -> DataFrame:
    """Union the rollups as ``table_name``, ``row_key``, ``description`` and ``amount`` rows."""
    aligned_dfs = []
    for df, table in zip(rollup_dfs, ROLLUP_TABLES):
        key_col, amount_col, *description_cols = table.schema.names
        description = (
            col(description_cols[0]) if description_cols else lit(None).cast(STRING)
        )
        aligned_dfs.append(
            df.select(
                lit(table.name).alias("table_name"),
                col(key_col).cast(STRING).alias("row_key"),
                description.alias("description"),
                col(amount_col).cast(TOTAL).alias("amount"),
            )
        )
    return reduce(DataFrame.unionByName, aligned_dfs)


def reprice_store(sales: DataFrame, store: str) -> DataFrame:
    """Apply price increases from new sales to the wide table and refresh its rollups.

    Only files affected by an increase are rewritten. Prices are only raised to an absolute value
    and the rollups are fully recomputed, so an interrupted run is safe to retry. Returns the
    changed line count per day, with the revenue before and after this run.
    """
    spark = sales.sparkSession
    wide_table = KeyedTable(spark, store, CUSTOMER_INVOICE)
    prices = materialize(
        build_product_dimension(sales).select("code", "unit_price"), "prices"
    )
    repriced = materialize(apply_price_increases(wide_table.read(), prices), "repriced")
    wide_table.upsert(repriced)
    return summarize_repricing_by_day(
        repriced, refresh_rollups(spark, store).daily_revenue
    )


@temporary_scratch()
def refresh_customers(changes: DataFrame, store: str) -> DataFrame:
    """Apply customer changes to all matching wide rows and return the updated table.

    Each attribute takes its value from the latest change that sets it. The changed rows are
    written in a single upsert, so the update is atomic and idempotent.
    """
    wide_table = KeyedTable(changes.sparkSession, store, CUSTOMER_INVOICE)
    latest_details = materialize(get_latest_customer_details(changes), "details")
    wide_table.upsert(
        materialize(
            apply_customer_changes(wide_table.read(), latest_details), "changed"
        )
    )
    return wide_table.read()


def reconcile_store(spark: SparkSession, store: str) -> DataFrame:
    """Return the days and products whose stored rollups do not match the stored wide table."""
    wide, *stored_rollups = read_wide_model(spark, store)
    return reconcile_rollups(wide, union_rollups(Rollups._make(stored_rollups)))


def compare_with_star(
    star: StarSchema, store: str, params: QuestionParams = QuestionParams()
) -> DataFrame:
    """Run the ten benchmark queries on the star schema and stored wide model; compare results."""
    return compare_questions(
        star, read_wide_model(star.invoice.sparkSession, store), params
    )
