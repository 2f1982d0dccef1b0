"""The ten retail questions, answered from the wide model without joins.

Some results differ from the star schema's. The wide table contains only lines with a matching
customer and product, its rollups exclude null dates and descriptions, and questions 5 and 6 return
totals for every customer rather than a ranking.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.retail.star_questions import (
    invoice_date_between,
    get_latest_invoice_date,
    sort_newest_first,
)


def get_invoice_email_wide(wide: DataFrame, invoice_id: int) -> DataFrame:
    """Question 1: return the customer email for an invoice, looked up by invoice ID alone."""
    return wide.where(col("invoice_id") == invoice_id).select("customer_email")


def get_latest_purchase_wide(wide: DataFrame, customer_id: int) -> DataFrame:
    """Question 2: return the date of a customer's latest purchase."""
    return get_latest_invoice_date(wide.where(col("customer_id") == customer_id))


def get_purchases_between_wide(
    wide: DataFrame, customer_id: int, start: datetime, end: datetime
) -> DataFrame:
    """Question 3: return a customer's purchases within a time range, newest first."""
    return get_purchase_history_wide(
        wide.where(invoice_date_between(start, end)), customer_id
    )


def get_purchase_history_wide(wide: DataFrame, customer_id: int) -> DataFrame:
    """Question 4: return all of a customer's purchases, newest first."""
    purchases_df = wide.where(col("customer_id") == customer_id).select(
        "customer_id",
        "invoice_id",
        "invoice_date",
        "product_code",
        "product_description",
        "product_quantity",
        "product_unit_price",
    )
    return sort_newest_first(purchases_df)


def get_customer_spend_wide(wide: DataFrame) -> DataFrame:
    """Question 5: return total expenditure per customer."""
    return wide.groupBy("customer_id").agg(
        F.sum("invoice_total").alias("customer_expenditure")
    )


def get_customer_totals_wide(wide: DataFrame) -> DataFrame:
    """Question 6: return expenditure and order count per customer. Each line counts as an order."""
    return wide.groupBy("customer_id").agg(
        F.sum("invoice_total").alias("customer_total_expenditure"),
        count("*").alias("number_of_orders"),
    )


def get_revenue_by_day_wide(daily_revenue: DataFrame) -> DataFrame:
    """Question 7: return revenue per calendar day from the precomputed rollup."""
    return daily_revenue.select("invoice_date", "daily_revenue")


def get_units_by_product_wide(product_sale_counts: DataFrame) -> DataFrame:
    """Question 8: return units sold per product from the precomputed rollup."""
    return product_sale_counts.select(
        "product_code", "product_description", "product_total_quantity_sold"
    )


def get_revenue_by_product_wide(product_revenue: DataFrame) -> DataFrame:
    """Question 9: return revenue per product from the precomputed rollup."""
    return product_revenue.select(
        "product_code", "product_description", "product_total_revenue"
    )


def get_invoices_by_postcode_wide(wide: DataFrame, postcode: str) -> DataFrame:
    """Question 10: return the invoices of all customers in a postcode."""
    return wide.where(col("customer_postcode") == postcode).select("invoice_id")
