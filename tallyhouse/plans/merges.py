"""Merge a new export into stored tables.

Each merge is a single atomic, idempotent upsert: an interruption leaves either the old table or the
new one, and rerunning a merge changes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tallyhouse.folders import materialize
from tallyhouse.functions.contacts import DEFAULT_SEED
from tallyhouse.operators.keys import with_merge_action
from tallyhouse.operators.retail.star import (
    build_customer_dimension,
    build_invoice_fact,
    build_product_dimension,
    star_join,
)
from tallyhouse.operators.retail.wide import daily_revenue, to_wide_schema
from tallyhouse.operators.skew import materialize_dimension
from tallyhouse.schemas import CUSTOMER, DAILY_REVENUE, PRODUCT, RETAIL_LINES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed import KeyedTable

# Export rows keyed by customer, date, product and invoice. Keeps each key's last row in file order.
KEYED_LINES = RETAIL_LINES._replace(
    name="keyed_lines",
    key=("customer_id", "invoice_date", "stock_code", "invoice_no"),
    newest_by="src_pos",
)
KEYLESS_LINES = RETAIL_LINES._replace(name="keyless_lines")


def apply_lines(batch_df: DataFrame, store_path: str) -> None:
    """Upsert a batch of export rows into ``keyed_lines``. Batches may arrive out of order.

    Rows with a null key column are quarantined in ``keyless_lines``, without duplicates.
    """
    spark = batch_df.sparkSession
    has_null_key = reduce(or_, (isnull(column) for column in KEYED_LINES.key))
    table = KeyedTable(spark, store_path, KEYED_LINES)
    quarantine = KeyedTable(spark, store_path, KEYLESS_LINES)
    run_concurrently(
        spark,
        [
            lambda: table.upsert(batch_df.where(~has_null_key), cluster=False),
            lambda: quarantine.upsert(batch_df.where(has_null_key), cluster=False),
        ],
    )


def merge_products(sales_df: DataFrame, store_path: str) -> DataFrame:
    """Upsert products from cleaned sales, overwriting existing ones even if the new price is lower.

    Returns the merged table with each product's ``action``.
    """
    table = KeyedTable(sales_df.sparkSession, store_path, PRODUCT)
    existing_df = table.read(missing_ok=True)
    incoming_df = materialize(build_product_dimension(sales_df), "product")
    table.upsert(incoming_df)
    return with_merge_action(table.read(), existing_df, incoming_df, "code")


def merge_customers(
    sales_df: DataFrame, store_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Insert new customers from cleaned sales, leaving existing customer records unchanged.

    Returns the merged table with each customer's ``action``.
    """
    table = KeyedTable(sales_df.sparkSession, store_path, CUSTOMER)
    existing_df = table.read(missing_ok=True)
    unmatched_df = build_customer_dimension(sales_df, seed).join(
        existing_df.select("id"), "id", "left_anti"
    )
    new_customers_df = materialize(unmatched_df, "customer")
    table.upsert(new_customers_df)
    return with_merge_action(table.read(), existing_df, new_customers_df, "id")


def reload_daily_revenue(sales_df: DataFrame, store_path: str) -> DataFrame:
    """Upsert daily revenue from cleaned sales, using each product's highest price in those sales.

    Returns the table with each day's ``previous_revenue``, which is null for a new day.
    """
    table = KeyedTable(sales_df.sparkSession, store_path, DAILY_REVENUE)
    previous_df = table.read(missing_ok=True).withColumnRenamed(
        "daily_revenue", "previous_revenue"
    )
    # The totals do not depend on invoice IDs, so any unique value works as a placeholder.
    lines_df = build_invoice_fact(sales_df.withColumn("id", col("src_pos")))
    prices_df = materialize_dimension(
        build_product_dimension(sales_df).select("code", "unit_price")
    )
    table.upsert(daily_revenue(to_wide_schema(star_join(lines_df, product=prices_df))))
    return table.read().join(previous_df, "invoice_date", "left")
