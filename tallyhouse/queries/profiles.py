"""Exact and approximate distinct counts and numeric profiles of the retail data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import materialize, materialize_all
from tallyhouse.operators.profile import describe, estimate_quartiles
from tallyhouse.operators.retail.cleaning import clean_sales_with_ids
from tallyhouse.operators.retail.distinct import (
    daily_sketches,
    distinct_counts,
    estimate_by_period,
)
from tallyhouse.operators.retail.star import star_join
from tallyhouse.operators.retail.wide import (
    daily_revenue,
    aggregate_product_totals,
    to_wide_schema,
)
from tallyhouse.queries.inputs import new_output_path, read_sales, read_shop_star
from tallyhouse.queries.shared_sql import SQL_SALES, SQL_WIDE, sql_profile
from tallyhouse.schemas import RETAIL_LINES
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import publish_version


def retail_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of invoices, customers, products and lines in cleaned sales."""
    return distinct_counts(read_sales(spark, data_dir))


RETAIL_DISTINCT_COUNTS_SQL = f"""
    SELECT count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
           count(DISTINCT stock_code) AS products, count(DISTINCT id) AS rekeyed_invoices
    FROM {SQL_SALES}
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct counts from stored sketches, one row per day."""
    sketches = publish_version(
        daily_sketches(read_sales(spark, data_dir)), new_output_path(spark)
    )
    return estimate_by_period(sketches)


def approx_retail_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quantity and price by country: exact count, min and max; approximate quartiles."""
    return estimate_quartiles(
        read_sales(spark, data_dir), ["country"], ["quantity", "price"]
    )


def retail_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column of the cleaned sales, with exact quartiles."""
    sales = clean_sales_with_ids(read_table(spark, data_dir, RETAIL_LINES))
    return describe(
        materialize(sales.select("quantity", "price", "customer_id", "id"), "numbers")
    )


RETAIL_DESCRIBE_SQL = sql_profile(
    quantity=f"SELECT quantity FROM {SQL_SALES}",
    price=f"SELECT price FROM {SQL_SALES}",
    customer_id=f"SELECT customer_id FROM {SQL_SALES}",
    id=f"SELECT id FROM {SQL_SALES}",
)


def wide_model_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures of the wide table and its rollups, with exact quartiles."""
    product, customer, invoice = read_shop_star(spark, data_dir)
    invoice_lines = to_wide_schema(star_join(invoice, customer.select("id"), product))
    wide = materialize(invoice_lines.drop("invoice_id", "customer_id"), "measures")
    measures = wide.select("product_quantity", "product_unit_price", "invoice_total")
    daily_totals, product_totals = materialize_all(
        days=daily_revenue(wide), products=aggregate_product_totals(wide)
    )
    return describe(measures, daily_totals, product_totals)


_SQL_PER_PRODUCT = (
    f"FROM {SQL_WIDE} WHERE product_description IS NOT NULL GROUP BY product_code"
)

WIDE_MODEL_DESCRIBE_SQL = sql_profile(
    product_quantity=f"SELECT product_quantity FROM {SQL_WIDE}",
    product_unit_price=f"SELECT product_unit_price FROM {SQL_WIDE}",
    invoice_total=f"SELECT invoice_total FROM {SQL_WIDE}",
    daily_revenue=f"""SELECT sum(invoice_total) FROM {SQL_WIDE}
                      WHERE invoice_date IS NOT NULL GROUP BY invoice_date::DATE""",
    product_total_revenue=f"SELECT sum(invoice_total) {_SQL_PER_PRODUCT}",
    product_total_quantity_sold=f"SELECT sum(product_quantity) {_SQL_PER_PRODUCT}",
)
