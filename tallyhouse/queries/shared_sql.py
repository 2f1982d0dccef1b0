"""SQL fragments shared by the reference SQL of several queries."""

from __future__ import annotations


def sql_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def sql_is_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND isfinite(try_cast({expr} AS DOUBLE)) IS TRUE)"


def sql_tokenize(expr: str) -> str:
    """Build a SQL expression that tokenizes text into lowercase words, excluding stop words."""
    tokens = rf"regexp_extract_all(lower({expr}), '[^ \t\n\r\f]+')"
    return f"[w FOR w IN [replace(t, ',', '') FOR t IN {tokens}] IF w NOT IN ('the', 'to')]"


def sql_profile(**subqueries: str) -> str:
    """Build SQL that returns one profile row per named subquery of a single numeric column."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max
        FROM (SELECT v::DOUBLE AS x FROM ({subquery}) selected(v))
        """ for name, subquery in subqueries.items())


SQL_IS_SALE = """
    invoice_no IS NOT NULL AND stock_code IS NOT NULL AND customer_id IS NOT NULL
    AND country IS NOT NULL AND price > 0 AND quantity > 0
"""

SQL_SALES = f"""(
    SELECT * FROM (SELECT *, row_number() OVER (ORDER BY src_pos) - 1 AS id FROM retail_lines)
    WHERE {SQL_IS_SALE}
)"""

SQL_SOLD_PRODUCTS = f"""(
    SELECT stock_code AS code, description, price AS unit_price FROM {SQL_SALES}
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY price DESC, src_pos) = 1
)"""

SQL_WIDE = """(
    SELECT i.id AS invoice_id, invoice_date, customer_id, product_code,
           quantity AS product_quantity, email AS customer_email,
           phone_number AS customer_phone_number, country AS customer_country,
           postcode AS customer_postcode, house_number AS customer_house_number,
           has_loyalty_card AS customer_has_loyalty_card, description AS product_description,
           unit_price AS product_unit_price, quantity * unit_price::DECIMAL(25, 3) AS invoice_total
    FROM shop_invoices i
    JOIN shop_customers c ON c.id = customer_id
    JOIN shop_products ON code = product_code
)"""
