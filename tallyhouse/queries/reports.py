"""Customer and product reports that supplement the ten benchmark queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conform import money_as_double
from tallyhouse.operators.retail import reports
from tallyhouse.queries.inputs import read_sales, read_shop_star
from tallyhouse.queries.shared_sql import SQL_SALES, SQL_SOLD_PRODUCTS


def top_customers_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by spend at list prices, directly from the raw export."""
    return money_as_double(reports.rank_top_spenders(read_sales(spark, data_dir)))


TOP_CUSTOMERS_FROM_RAW_SQL = f"""
    SELECT (row_number() OVER (ORDER BY spent DESC, customer_id))::INTEGER AS position, customer_id,
           customer_id || '@gmail.com' AS email, spent::DOUBLE AS total_expenditure
    FROM (SELECT customer_id, sum(quantity * unit_price) AS spent
          FROM {SQL_SALES} JOIN {SQL_SOLD_PRODUCTS} ON code = stock_code GROUP BY customer_id)
    ORDER BY position LIMIT 100
"""


def repricing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between revenue at each product's highest price and its actual revenue."""
    return money_as_double(reports.compute_repricing_gap(read_sales(spark, data_dir)))


REPRICING_GAP_SQL = f"""
    SELECT code, p.unit_price::DOUBLE AS unit_price, sum(quantity * price)::DOUBLE AS paid_revenue,
           sum(quantity * p.unit_price)::DOUBLE AS listed_revenue,
           sum(quantity * (p.unit_price - price))::DOUBLE AS gap
    FROM {SQL_SALES} JOIN {SQL_SOLD_PRODUCTS} p ON code = stock_code GROUP BY ALL
"""


def product_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from the quantity and price paid per line."""
    return reports.estimate_price_elasticity(read_sales(spark, data_dir))


PRODUCT_PRICE_RESPONSE_SQL = f"""
    SELECT stock_code AS code, count(*) AS line_count,
           regr_intercept(ln(quantity), ln(price)) AS intercept,
           regr_slope(ln(quantity), ln(price)) AS elasticity
    FROM {SQL_SALES} GROUP BY code HAVING line_count >= 10 AND count(DISTINCT price) >= 2
"""


def product_copurchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, ranked by shared invoices."""
    return reports.find_top_copurchases(read_sales(spark, data_dir))


PRODUCT_COPURCHASES_SQL = f"""
    WITH links AS (SELECT DISTINCT invoice_no, stock_code FROM {SQL_SALES})
    SELECT a.stock_code AS code,
           (row_number() OVER (PARTITION BY a.stock_code
                               ORDER BY count(*) DESC, b.stock_code))::INTEGER AS position,
           b.stock_code AS other_code, count(*) AS shared_invoices
    FROM links a JOIN links b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY a.stock_code, b.stock_code QUALIFY position <= 5
"""


def latest_purchase_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase and its product, ignoring null invoice dates."""
    return reports.get_latest_purchase_per_customer(read_shop_star(spark, data_dir))


LATEST_PURCHASE_PER_CUSTOMER_SQL = """
    SELECT c.id AS customer_id, email, i.id AS invoice_id, invoice_date, product_code, description
    FROM shop_customers c
    LEFT JOIN (
        SELECT * FROM shop_invoices WHERE invoice_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC, id) = 1
    ) i ON i.customer_id = c.id
    LEFT JOIN shop_products ON code = product_code
"""


def purchase_matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product centrality in the customer-product graph with ten power iterations."""
    return reports.compute_product_centrality(read_shop_star(spark, data_dir).invoice)


PURCHASE_MATRIX_POWER_ITERATION_SQL = """
    WITH RECURSIVE links AS (SELECT DISTINCT customer_id, product_code FROM shop_invoices),
    scores(iteration, product_code, buyers, score) AS (
        SELECT 0, product_code, count(*), 1::DOUBLE FROM links GROUP BY product_code
        UNION ALL
        SELECT iteration + 1, product_code, count(*), sum(worth) / sum(sum(worth)) OVER ()
        FROM (SELECT iteration, customer_id, sum(score) AS worth
              FROM scores JOIN links USING (product_code) WHERE iteration < 10 GROUP BY ALL)
        JOIN links USING (customer_id) GROUP BY iteration, product_code
    )
    SELECT product_code, buyers, score FROM scores WHERE iteration = 10
"""
