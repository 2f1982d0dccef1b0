"""The ten retail queries, implemented on the star schema.

Where possible, lines are aggregated before joining to a dimension, so the join sees one row per
key regardless of skew. Descending sorts place nulls first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc_nulls_first, lit

from tallyhouse.operators.retail.star import StarSchema, line_revenue, star_join
from tallyhouse.schemas import TIMESTAMP_NTZ


def invoice_date_between(start: datetime, end: datetime) -> Column:
    """Return an inclusive range predicate on ``invoice_date``, independent of time zone."""
    start_ts, end_ts = (
        lit(bound.isoformat()).cast(TIMESTAMP_NTZ) for bound in (start, end)
    )
    return col("invoice_date").between(start_ts, end_ts)


def sort_newest_first(purchases: DataFrame) -> DataFrame:
    return purchases.orderBy(desc_nulls_first("invoice_date"), "invoice_id")


def get_latest_invoice_date(lines: DataFrame) -> DataFrame:
    """Return the latest ``invoice_date``, ranking null as latest; empty if there are no lines."""
    return (
        lines.select("invoice_date").orderBy(desc_nulls_first("invoice_date")).limit(1)
    )


def get_customer_lines(star: StarSchema, customer_id: int) -> DataFrame:
    """Return a customer's invoice lines; empty if the id is not in the customer dimension."""
    # The id is the primary key, so at most one row is broadcast.
    matches_customer = col("customer_id") == customer_id
    customer = star.customer.withColumnRenamed("id", "customer_id").where(
        matches_customer
    )
    return star.invoice.where(matches_customer).join(
        broadcast(customer), "customer_id", "left_semi"
    )


def invoice_email(star: StarSchema, invoice_id: int) -> DataFrame:
    """Query 1: return the ``email`` of the customer on an invoice."""
    # The id is the primary key, so at most one row is broadcast.
    customer_key = star.invoice.where(col("id") == invoice_id).select(
        col("customer_id").alias("id")
    )
    return star.customer.join(broadcast(customer_key), "id").select("email")


def get_latest_purchase(star: StarSchema, customer_id: int) -> DataFrame:
    """Query 2: return the date of a customer's latest purchase."""
    return get_latest_invoice_date(get_customer_lines(star, customer_id))


def get_purchases_between(
    star: StarSchema, customer_id: int, start: datetime, end: datetime
) -> DataFrame:
    """Query 3: return a customer's purchases within a time range, newest first."""
    lines_in_range = star.invoice.where(invoice_date_between(start, end))
    return get_purchase_history(star._replace(invoice=lines_in_range), customer_id)


def get_purchase_history(star: StarSchema, customer_id: int) -> DataFrame:
    """Query 4: return all of a customer's purchases, newest first."""
    purchases = star_join(
        get_customer_lines(star, customer_id), product=star.product
    ).select(
        "customer_id",
        col("id").alias("invoice_id"),
        "invoice_date",
        "product_code",
        "description",
        "quantity",
        "unit_price",
    )
    return sort_newest_first(purchases)


def _join_unit_prices(star: StarSchema) -> DataFrame:
    return star_join(star.invoice, product=star.product.select("code", "unit_price"))


def customer_expenditure(star: StarSchema) -> DataFrame:
    """Return ``email``, ``line_count`` and ``total_expenditure`` per matched customer ``id``."""
    totals = (
        _join_unit_prices(star)
        .groupBy(col("customer_id").alias("id"))
        .agg(
            count("*").alias("line_count"),
            F.sum(line_revenue()).alias("total_expenditure"),
        )
    )
    return star.customer.select("id", "email").join(totals, "id")


def top_k_by_expenditure(expenditure: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``total_expenditure``, breaking ties by lowest ``id``."""
    return expenditure.orderBy(desc_nulls_first("total_expenditure"), "id").limit(k)


def get_top_customers(star: StarSchema, k: int = 100) -> DataFrame:
    """Query 5: return the top ``k`` customers by total expenditure."""
    return top_k_by_expenditure(customer_expenditure(star), k).select(
        "email", "total_expenditure"
    )


def get_average_order_value(star: StarSchema) -> DataFrame:
    """Query 6: return each customer's average order value, treating each line as an order."""
    average = col("total_expenditure").cast("double") / col("line_count")
    averages = customer_expenditure(star).select(
        "id", average.alias("average_order_expenditure")
    )
    return averages.orderBy(desc_nulls_first("average_order_expenditure"), "id")


def get_revenue_by_day(star: StarSchema) -> DataFrame:
    """Query 7: return revenue per calendar day, newest first. Null dates form their own group."""
    by_day = _join_unit_prices(star).groupBy(
        col("invoice_date").cast("date").alias("date")
    )
    revenue = by_day.agg(F.sum(line_revenue()).alias("total_revenue"))
    return revenue.orderBy(desc_nulls_first("date"))


def _rank_products(star: StarSchema, metric: Column, metric_name: str) -> DataFrame:
    """Sort sold products by descending ``metric``, computed from total ``quantity`` and price."""
    by_code = star.invoice.groupBy(col("product_code").alias("code"))
    sold_products = star.product.join(
        by_code.agg(F.sum("quantity").alias("quantity")), "code"
    )
    product_metrics = sold_products.select(
        "code", "description", metric.alias(metric_name)
    )
    return product_metrics.orderBy(desc_nulls_first(metric_name), "code")


def get_units_by_product(star: StarSchema) -> DataFrame:
    """Query 8: return units sold per product, highest first."""
    return _rank_products(star, col("quantity"), "total_quantity_sold")


def get_revenue_by_product(star: StarSchema) -> DataFrame:
    """Query 9: return revenue per product, highest first."""
    return _rank_products(star, line_revenue(), "total_revenue")


def get_invoices_by_postcode(star: StarSchema, postcode: str) -> DataFrame:
    """Query 10: return the invoice ids of all customers in a postcode."""
    customer_ids = star.customer.where(col("postcode") == postcode).select("id")
    return star_join(star.invoice, customer=customer_ids).select(
        col("id").alias("invoice_id")
    )
