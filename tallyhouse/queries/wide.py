"""Load and update jobs for the shop's wide model, plus the ten retail queries on it.

Each query first loads the one table it needs into a new store, then reads only that table. To
query a store that is already loaded, call the operators directly instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conform import money_as_double
from tallyhouse.operators.retail import wide_questions as questions
from tallyhouse.operators.retail.star import star_join
from tallyhouse.operators.retail.wide import (
    daily_revenue,
    product_revenue,
    product_sale_counts,
    reconcile_rollups,
    rollups,
    to_wide_schema,
)
from tallyhouse.plans.wide_store import (
    compare_with_star,
    union_rollups,
    load_wide_model,
    load_wide_table,
    refresh_customers,
    reprice_store,
    upsert_keyed_table,
    write_rollups,
)
from tallyhouse.queries import star
from tallyhouse.queries.inputs import (
    SHOP_CUSTOMER_CHANGES,
    STORE_ROLLUPS,
    STORE_WIDE_ROWS,
    new_output_path,
    read_sales,
    read_shop_star,
)
from tallyhouse.queries.shared_sql import SQL_SOLD_PRODUCTS, SQL_WIDE
from tallyhouse.queries.star import QUESTION_PARAMS, SQL_EXPENDITURE, SQL_IN_PERIOD
from tallyhouse.schemas import (
    CUSTOMER_DETAIL_TYPES,
    DAILY_REVENUE,
    PRODUCT_REVENUE,
    PRODUCT_SALE_COUNTS,
    Table,
)
from tallyhouse.sources.tables import read_table

# When run standalone, query 10 uses a different postcode for the wide model than the star schema.
POSTCODE = "21187"


def _build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_wide_table(read_shop_star(spark, data_dir), new_output_path(spark))


def _read_rollup_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table rows without the customer attributes, which the rollups do not use."""
    product, customer, invoice = read_shop_star(spark, data_dir)
    return to_wide_schema(star_join(invoice, customer.select("id"), product))


def _build_rollup_table(
    spark: SparkSession,
    data_dir: str,
    rollup_fn: Callable[[DataFrame], DataFrame],
    table: Table,
) -> DataFrame:
    return upsert_keyed_table(
        rollup_fn(_read_rollup_input(spark, data_dir)), new_output_path(spark), table
    )


def wide_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide table twice and return it. The load is idempotent, so each row appears once."""
    star_tables = read_shop_star(spark, data_dir)
    store_path = new_output_path(spark)
    load_wide_table(star_tables, store_path)
    return money_as_double(load_wide_table(star_tables, store_path))


WIDE_STORE_LOAD_SQL = f"""
    SELECT * REPLACE (product_unit_price::DOUBLE AS product_unit_price,
                      invoice_total::DOUBLE AS invoice_total)
    FROM {SQL_WIDE}
"""


def invoice_email_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer email for one invoice."""
    return questions.get_invoice_email_wide(
        _build_wide_table(spark, data_dir), QUESTION_PARAMS.invoice_id
    )


INVOICE_EMAIL_WIDE_SQL = f"""
    SELECT customer_email FROM {SQL_WIDE} WHERE invoice_id = {QUESTION_PARAMS.invoice_id}
"""


def latest_purchase_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer's latest purchase date, or null if any of their rows has a null date."""
    return questions.get_latest_purchase_wide(
        _build_wide_table(spark, data_dir), QUESTION_PARAMS.customer_id
    )


LATEST_PURCHASE_WIDE_SQL = f"""
    SELECT invoice_date FROM {SQL_WIDE} WHERE customer_id = {QUESTION_PARAMS.customer_id}
    ORDER BY invoice_date DESC NULLS FIRST LIMIT 1
"""


def purchase_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases for one customer, newest first."""
    wide_df = _build_wide_table(spark, data_dir)
    return money_as_double(
        questions.get_purchase_history_wide(wide_df, QUESTION_PARAMS.customer_id)
    )


PURCHASE_HISTORY_WIDE_SQL = f"""
    SELECT customer_id, invoice_id, invoice_date, product_code, product_description,
           product_quantity, product_unit_price::DOUBLE AS product_unit_price
    FROM {SQL_WIDE} WHERE customer_id = {QUESTION_PARAMS.customer_id}
    ORDER BY invoice_date DESC NULLS FIRST, invoice_id
"""


def purchases_between_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer's purchases within a one-year date range, newest first."""
    wide_df = _build_wide_table(spark, data_dir)
    purchases = questions.get_purchases_between_wide(
        wide_df, QUESTION_PARAMS.customer_id, QUESTION_PARAMS.start, QUESTION_PARAMS.end
    )
    return money_as_double(purchases)


PURCHASES_BETWEEN_WIDE_SQL = f"""
    SELECT * FROM ({PURCHASE_HISTORY_WIDE_SQL}) WHERE {SQL_IN_PERIOD}
    ORDER BY invoice_date DESC, invoice_id
"""


def customer_spend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer."""
    return money_as_double(
        questions.get_customer_spend_wide(_build_wide_table(spark, data_dir))
    )


CUSTOMER_SPEND_WIDE_SQL = f"""
    SELECT customer_id, sum(invoice_total)::DOUBLE AS customer_expenditure
    FROM {SQL_WIDE} GROUP BY ALL
"""


def customer_totals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend and invoice line count per customer."""
    return money_as_double(
        questions.get_customer_totals_wide(_build_wide_table(spark, data_dir))
    )


CUSTOMER_TOTALS_WIDE_SQL = f"""
    SELECT customer_id, sum(invoice_total)::DOUBLE AS customer_total_expenditure,
           count(*) AS number_of_orders
    FROM {SQL_WIDE} GROUP BY ALL
"""


def revenue_by_day_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day from the rollup table."""
    rollup_df = _build_rollup_table(spark, data_dir, daily_revenue, DAILY_REVENUE)
    return money_as_double(questions.get_revenue_by_day_wide(rollup_df))


REVENUE_BY_DAY_WIDE_SQL = f"""
    SELECT invoice_date::DATE AS invoice_date, sum(invoice_total)::DOUBLE AS daily_revenue
    FROM {SQL_WIDE} WHERE invoice_date IS NOT NULL GROUP BY ALL
"""


def units_by_product_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product from the rollup table, excluding null descriptions."""
    rollup_df = _build_rollup_table(
        spark, data_dir, product_sale_counts, PRODUCT_SALE_COUNTS
    )
    return questions.get_units_by_product_wide(rollup_df)


UNITS_BY_PRODUCT_WIDE_SQL = f"""
    SELECT product_code, product_description,
           sum(product_quantity)::BIGINT AS product_total_quantity_sold
    FROM {SQL_WIDE} WHERE product_description IS NOT NULL GROUP BY ALL
"""


def revenue_by_product_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product from the rollup table, excluding null descriptions."""
    rollup_df = _build_rollup_table(spark, data_dir, product_revenue, PRODUCT_REVENUE)
    return money_as_double(questions.get_revenue_by_product_wide(rollup_df))


REVENUE_BY_PRODUCT_WIDE_SQL = f"""
    SELECT product_code, product_description, sum(invoice_total)::DOUBLE AS product_total_revenue
    FROM {SQL_WIDE} WHERE product_description IS NOT NULL GROUP BY ALL
"""


def invoices_by_postcode_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice IDs for all customers in one postcode."""
    return questions.get_invoices_by_postcode_wide(
        _build_wide_table(spark, data_dir), POSTCODE
    )


def _sql_invoices_by_postcode(postcode: str) -> str:
    return f"SELECT invoice_id FROM {SQL_WIDE} WHERE customer_postcode = '{postcode}'"


INVOICES_BY_POSTCODE_WIDE_SQL = _sql_invoices_by_postcode(POSTCODE)


def rollup_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three rollup tables and return the union of their rows."""
    stored_rollups = write_rollups(
        rollups(_read_rollup_input(spark, data_dir)), new_output_path(spark)
    )
    return money_as_double(union_rollups(stored_rollups))


ROLLUP_STORE_LOAD_SQL = f"""
    SELECT 'daily_revenue' AS table_name, invoice_date::VARCHAR AS row_key,
           NULL::VARCHAR AS description, daily_revenue AS amount
    FROM ({REVENUE_BY_DAY_WIDE_SQL})
    UNION ALL SELECT 'product_revenue', * FROM ({REVENUE_BY_PRODUCT_WIDE_SQL})
    UNION ALL SELECT 'product_sale_counts', * FROM ({UNITS_BY_PRODUCT_WIDE_SQL})
"""


def wide_store_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the export's price increases to the wide table and report the daily revenue impact."""
    store_path = new_output_path(spark)
    load_wide_model(read_shop_star(spark, data_dir), store_path)
    return money_as_double(reprice_store(read_sales(spark, data_dir), store_path))


WIDE_STORE_REPRICE_SQL = f"""
    SELECT invoice_date::DATE AS invoice_date,
           count(*) FILTER (unit_price > product_unit_price) AS changed_lines,
           sum(invoice_total)::DOUBLE AS old_revenue,
           sum(product_quantity * greatest(unit_price, product_unit_price))::DOUBLE AS new_revenue
    FROM {SQL_WIDE} LEFT JOIN {SQL_SOLD_PRODUCTS} ON code = product_code
    WHERE invoice_date IS NOT NULL GROUP BY ALL
"""


def wide_store_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer attribute changes to the stored wide table and return the updated table."""
    store_path = new_output_path(spark)
    load_wide_table(read_shop_star(spark, data_dir), store_path)
    changes = read_table(spark, data_dir, SHOP_CUSTOMER_CHANGES)
    return money_as_double(refresh_customers(changes, store_path))


_SQL_UPDATED_CUSTOMER_COLUMNS = ", ".join(
    f"coalesce({name}, customer_{name}) AS customer_{name}"
    for name in CUSTOMER_DETAIL_TYPES
)
_SQL_LATEST_CUSTOMER_DETAILS = ", ".join(
    f"arg_max({name}, (changed_at, change_id)) AS {name}"
    for name in CUSTOMER_DETAIL_TYPES
)

WIDE_STORE_CUSTOMER_REFRESH_SQL = f"""
    SELECT wide.* REPLACE ({_SQL_UPDATED_CUSTOMER_COLUMNS}) FROM ({WIDE_STORE_LOAD_SQL}) wide
    LEFT JOIN (SELECT customer_id, {_SQL_LATEST_CUSTOMER_DETAILS} FROM shop_customer_changes GROUP BY customer_id)
    USING (customer_id)
"""


def rollup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and products where a store dump's rollups do not match its wide table."""
    wide_df, rollups_df = (
        read_table(spark, data_dir, t) for t in (STORE_WIDE_ROWS, STORE_ROLLUPS)
    )
    return money_as_double(reconcile_rollups(wide_df, rollups_df))


ROLLUP_RECONCILE_SQL = """
    WITH described AS (FROM store_wide_rows WHERE product_description IS NOT NULL),
    expected(table_name, row_key, due) AS (
        SELECT 'daily_revenue', invoice_date::DATE::VARCHAR, sum(invoice_total)
        FROM store_wide_rows WHERE invoice_date IS NOT NULL GROUP BY 2
        UNION ALL
        SELECT 'product_revenue', product_code, sum(invoice_total) FROM described GROUP BY 2
        UNION ALL
        SELECT 'product_sale_counts', product_code, sum(product_quantity)::BIGINT
        FROM described GROUP BY 2
    ), listed AS (
        SELECT table_name, row_key, count(*) AS n, sum(amount) AS held
        FROM store_rollups GROUP BY ALL
    )
    SELECT table_name, row_key,
           CASE WHEN n IS NULL THEN 'missing' WHEN due IS NULL THEN 'orphan'
                WHEN n > 1 THEN 'duplicate' WHEN held IS DISTINCT FROM due THEN 'differs'
           END AS status,
           coalesce(n, 0) AS stored_rows, held::DOUBLE AS stored_amount,
           due::DOUBLE AS expected_amount, (coalesce(held, 0) - coalesce(due, 0))::DOUBLE AS drift
    FROM expected FULL JOIN listed USING (table_name, row_key) WHERE status IS NOT NULL
"""


def question_suite_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten queries on the star and wide models and report whether the results match."""
    star_tables = read_shop_star(spark, data_dir)
    store_path = new_output_path(spark)
    load_wide_model(star_tables, store_path)
    return compare_with_star(star_tables, store_path, QUESTION_PARAMS)


def _sql_comparison(
    question_number: int,
    star_sql: str,
    wide_sql: str,
    comparison_sql: tuple[str, str] | None = None,
) -> str:
    left, right = comparison_sql or (star_sql, wide_sql)
    return f"""
        SELECT {question_number} AS question, (SELECT count(*) FROM ({star_sql})) AS star_rows,
               (SELECT count(*) FROM ({wide_sql})) AS wide_rows,
               NOT EXISTS (({left}) EXCEPT ALL ({right}))
                   AND NOT EXISTS (({right}) EXCEPT ALL ({left})) AS agree
    """


_SQL_TOP_CUSTOMER_SPEND = (
    f"SELECT id, spent::DOUBLE FROM {SQL_EXPENDITURE} ORDER BY 2 DESC, 1 LIMIT {QUESTION_PARAMS.top}",
    f"{CUSTOMER_SPEND_WIDE_SQL} ORDER BY 2 DESC, 1 LIMIT {QUESTION_PARAMS.top}",
)
_SQL_CUSTOMER_TOTALS = (
    f"SELECT id, spent::DOUBLE, lines FROM {SQL_EXPENDITURE}",
    CUSTOMER_TOTALS_WIDE_SQL,
)

QUESTION_SUITE_COMPARE_SQL = " UNION ALL ".join(
    [
        _sql_comparison(1, star.INVOICE_EMAIL_SQL, INVOICE_EMAIL_WIDE_SQL),
        _sql_comparison(2, star.LATEST_PURCHASE_SQL, LATEST_PURCHASE_WIDE_SQL),
        _sql_comparison(3, star.PURCHASES_BETWEEN_SQL, PURCHASES_BETWEEN_WIDE_SQL),
        _sql_comparison(4, star.PURCHASE_HISTORY_SQL, PURCHASE_HISTORY_WIDE_SQL),
        _sql_comparison(
            5, star.TOP_CUSTOMERS_SQL, CUSTOMER_SPEND_WIDE_SQL, _SQL_TOP_CUSTOMER_SPEND
        ),
        _sql_comparison(
            6,
            star.AVERAGE_ORDER_VALUE_SQL,
            CUSTOMER_TOTALS_WIDE_SQL,
            _SQL_CUSTOMER_TOTALS,
        ),
        _sql_comparison(7, star.REVENUE_BY_DAY_SQL, REVENUE_BY_DAY_WIDE_SQL),
        _sql_comparison(8, star.UNITS_BY_PRODUCT_SQL, UNITS_BY_PRODUCT_WIDE_SQL),
        _sql_comparison(9, star.REVENUE_BY_PRODUCT_SQL, REVENUE_BY_PRODUCT_WIDE_SQL),
        _sql_comparison(
            10,
            star.INVOICES_BY_POSTCODE_SQL,
            _sql_invoices_by_postcode(QUESTION_PARAMS.postcode),
        ),
    ]
)
