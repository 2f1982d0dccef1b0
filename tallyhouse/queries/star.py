"""The ten retail queries on the shop's star schema, plus an integrity check of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conform import money_as_double
from tallyhouse.operators.retail import star_questions as questions
from tallyhouse.operators.retail.suite import QuestionParams
from tallyhouse.plans.relational import check_star
from tallyhouse.queries.inputs import new_output_path, read_shop_star

QUESTION_PARAMS = QuestionParams()

_SQL_CUSTOMER_LINES = "shop_invoices i JOIN shop_customers c ON c.id = customer_id"
_SQL_JOIN_PRODUCTS = "JOIN shop_products ON code = product_code"


def invoice_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer email for one invoice."""
    return questions.invoice_email(
        read_shop_star(spark, data_dir), QUESTION_PARAMS.invoice_id
    )


INVOICE_EMAIL_SQL = (
    f"SELECT email FROM {_SQL_CUSTOMER_LINES} WHERE i.id = {QUESTION_PARAMS.invoice_id}"
)


def latest_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer's latest purchase date, or null if any of their lines has a null date."""
    return questions.get_latest_purchase(
        read_shop_star(spark, data_dir), QUESTION_PARAMS.customer_id
    )


LATEST_PURCHASE_SQL = f"""
    SELECT invoice_date FROM {_SQL_CUSTOMER_LINES} WHERE customer_id = {QUESTION_PARAMS.customer_id}
    ORDER BY invoice_date DESC NULLS FIRST LIMIT 1
"""


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases for one customer, newest first."""
    return money_as_double(
        questions.get_purchase_history(
            read_shop_star(spark, data_dir), QUESTION_PARAMS.customer_id
        )
    )


PURCHASE_HISTORY_SQL = f"""
    SELECT customer_id, i.id AS invoice_id, invoice_date, product_code, description, quantity,
           unit_price::DOUBLE AS unit_price
    FROM {_SQL_CUSTOMER_LINES} {_SQL_JOIN_PRODUCTS} WHERE customer_id = {QUESTION_PARAMS.customer_id}
    ORDER BY invoice_date DESC NULLS FIRST, invoice_id
"""


def purchases_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer's purchases within a one-year date range, newest first."""
    star = read_shop_star(spark, data_dir)
    return money_as_double(
        questions.get_purchases_between(
            star,
            QUESTION_PARAMS.customer_id,
            QUESTION_PARAMS.start,
            QUESTION_PARAMS.end,
        )
    )


SQL_IN_PERIOD = f"invoice_date BETWEEN TIMESTAMP '{QUESTION_PARAMS.start}' AND TIMESTAMP '{QUESTION_PARAMS.end}'"

PURCHASES_BETWEEN_SQL = f"""
    SELECT * FROM ({PURCHASE_HISTORY_SQL}) WHERE {SQL_IN_PERIOD}
    ORDER BY invoice_date DESC, invoice_id
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by total spend."""
    return money_as_double(
        questions.get_top_customers(
            read_shop_star(spark, data_dir), QUESTION_PARAMS.top
        )
    )


SQL_EXPENDITURE = f"""(
    SELECT c.id, email, sum(quantity * unit_price) AS spent, count(*) AS lines
    FROM {_SQL_CUSTOMER_LINES} {_SQL_JOIN_PRODUCTS} GROUP BY ALL
)"""

TOP_CUSTOMERS_SQL = f"""
    SELECT email, spent::DOUBLE AS total_expenditure FROM {SQL_EXPENDITURE}
    ORDER BY spent DESC, id LIMIT {QUESTION_PARAMS.top}
"""


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average spend per invoice line, highest first."""
    return questions.get_average_order_value(read_shop_star(spark, data_dir))


AVERAGE_ORDER_VALUE_SQL = f"""
    SELECT id, spent::DOUBLE / lines AS average_order_expenditure FROM {SQL_EXPENDITURE}
    ORDER BY average_order_expenditure DESC, id
"""


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day, newest first. Null dates form their own group."""
    return money_as_double(
        questions.get_revenue_by_day(read_shop_star(spark, data_dir))
    )


REVENUE_BY_DAY_SQL = f"""
    SELECT invoice_date::DATE AS date, sum(quantity * unit_price)::DOUBLE AS total_revenue
    FROM shop_invoices {_SQL_JOIN_PRODUCTS} GROUP BY ALL ORDER BY date DESC NULLS FIRST
"""


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product, highest first."""
    return questions.get_units_by_product(read_shop_star(spark, data_dir))


UNITS_BY_PRODUCT_SQL = f"""
    SELECT code, description, sum(quantity)::BIGINT AS total_quantity_sold
    FROM shop_invoices {_SQL_JOIN_PRODUCTS} GROUP BY ALL ORDER BY total_quantity_sold DESC, code
"""


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product, highest first."""
    return money_as_double(
        questions.get_revenue_by_product(read_shop_star(spark, data_dir))
    )


REVENUE_BY_PRODUCT_SQL = f"""
    SELECT code, description, sum(quantity * unit_price)::DOUBLE AS total_revenue
    FROM shop_invoices {_SQL_JOIN_PRODUCTS} GROUP BY ALL ORDER BY total_revenue DESC, code
"""


def invoices_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice IDs for all customers in one postcode."""
    return questions.get_invoices_by_postcode(
        read_shop_star(spark, data_dir), QUESTION_PARAMS.postcode
    )


INVOICES_BY_POSTCODE_SQL = f"""
    SELECT i.id AS invoice_id FROM {_SQL_CUSTOMER_LINES} WHERE postcode = '{QUESTION_PARAMS.postcode}'
"""


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keys of rows that a join or rollup would drop, and return counts per check."""
    return check_star(read_shop_star(spark, data_dir), new_output_path(spark))


STAR_INTEGRITY_CHECK_SQL = """
    SELECT 'invoice_without_customer' AS check_name, count(*) AS checked_rows,
           count(*) FILTER (customer_id NOT IN (SELECT id FROM shop_customers)) AS failed_rows
    FROM shop_invoices
    UNION ALL
    SELECT 'invoice_without_product', count(*),
           count(*) FILTER (product_code NOT IN (SELECT code FROM shop_products))
    FROM shop_invoices
    UNION ALL
    SELECT 'invoice_without_date', count(*), count(*) FILTER (invoice_date IS NULL)
    FROM shop_invoices
    UNION ALL
    SELECT 'customer_without_invoice', count(*),
           count(*) FILTER (id NOT IN (SELECT customer_id FROM shop_invoices))
    FROM shop_customers
    UNION ALL
    SELECT 'product_without_invoice', count(*),
           count(*) FILTER (code NOT IN (SELECT product_code FROM shop_invoices))
    FROM shop_products
    UNION ALL
    SELECT 'product_without_description', count(*), count(*) FILTER (description IS NULL)
    FROM shop_products
"""
