"""Queries that upsert the retail export into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.conform import money_as_double
from tallyhouse.operators.ordering import take_percent
from tallyhouse.plans.merges import (
    KEYED_LINES,
    apply_lines,
    merge_customers,
    merge_products,
    reload_daily_revenue,
)
from tallyhouse.plans.wide_store import upsert_keyed_table
from tallyhouse.queries.inputs import new_output_path, read_sales, read_shop_star
from tallyhouse.queries.retail_build import RETAIL_CUSTOMER_TABLE_SQL, sql_cuts
from tallyhouse.queries.shared_sql import SQL_SOLD_PRODUCTS
from tallyhouse.schemas import CUSTOMER, PRODUCT, RETAIL_LINES
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import read_table

NUM_BATCHES = 3


def retail_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full export in consecutive batches and return the resulting keyed table."""
    raw = read_table(spark, data_dir, RETAIL_LINES)
    store = new_output_path(spark)
    min_pos, max_pos = raw.agg(F.min("src_pos"), F.max("src_pos")).fillna(0).first()
    batch_span = (max_pos - min_pos) // NUM_BATCHES + 1
    for start in range(min_pos, min_pos + NUM_BATCHES * batch_span, batch_span):
        apply_lines(
            raw.where(col("src_pos").between(start, start + batch_span - 1)), store
        )
    return money_as_double(KeyedTable(spark, store, KEYED_LINES).read())


RETAIL_KEYED_UPSERT_SQL = """
    SELECT * REPLACE (price::DOUBLE AS price) FROM retail_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
      AND stock_code IS NOT NULL AND invoice_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, invoice_date, stock_code, invoice_no ORDER BY src_pos DESC) = 1
"""


def product_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export's products into the shop's product table and return the result."""
    store = new_output_path(spark)
    upsert_keyed_table(read_shop_star(spark, data_dir).product, store, PRODUCT)
    return money_as_double(merge_products(read_sales(spark, data_dir), store))


PRODUCT_TABLE_MERGE_SQL = f"""
    WITH incoming AS {SQL_SOLD_PRODUCTS}
    SELECT code, description, unit_price::DOUBLE AS unit_price,
           if(code IN (SELECT code FROM shop_products), 'replaced', 'inserted') AS action
    FROM incoming
    UNION ALL SELECT *, 'kept' FROM shop_products ANTI JOIN incoming USING (code)
"""


def customer_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the export's new customers into the shop's customer table and return the result."""
    store = new_output_path(spark)
    upsert_keyed_table(read_shop_star(spark, data_dir).customer, store, CUSTOMER)
    merged = merge_customers(read_sales(spark, data_dir), store)
    return merged.select("id", "email", "country", "action")


CUSTOMER_TABLE_MERGE_SQL = f"""
    SELECT id, email, country, 'kept' AS action FROM shop_customers
    UNION ALL
    SELECT id, email, country, 'inserted'
    FROM ({RETAIL_CUSTOMER_TABLE_SQL}) ANTI JOIN shop_customers USING (id)
"""


def daily_revenue_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily revenue from 20% of the export, reload from all of it, and return both totals."""
    sales = read_sales(spark, data_dir)
    store = new_output_path(spark)
    reload_daily_revenue(take_percent(sales, 20), store)
    return money_as_double(reload_daily_revenue(sales, store))


DAILY_REVENUE_RELOAD_SQL = f"""
    SELECT invoice_date::DATE AS invoice_date,
           (sum(revenue) FILTER (percentage = 100))::DOUBLE AS daily_revenue,
           (sum(revenue) FILTER (percentage = 20))::DOUBLE AS previous_revenue
    FROM (SELECT *, quantity * max(price) OVER (PARTITION BY percentage, stock_code) AS revenue
          FROM {sql_cuts("20, 100")})
    WHERE invoice_date IS NOT NULL GROUP BY ALL
"""
