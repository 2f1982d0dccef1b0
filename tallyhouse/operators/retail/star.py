"""Build and join the star schema's product, customer and invoice tables from cleaned sales."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, sequence, struct

from tallyhouse.functions.contacts import DEFAULT_SEED, contact_details
from tallyhouse.operators.keys import last_per_key
from tallyhouse.operators.skew import (
    count_skewed_values,
    fits_broadcast,
    lookup_join,
    measure_dimensions_concurrently,
    ordered_lookup_join,
)
from tallyhouse.schemas import CUSTOMER, PRODUCT

# Column that indexes the nested subsets of an export, starting at 0 for the smallest.
SUBSET_COL = "cut"


class StarSchema(NamedTuple):
    """The dimension and fact tables, in load order. Each has a unique key."""

    product: DataFrame
    customer: DataFrame
    invoice: DataFrame


class LineCounts(NamedTuple):
    """The ``line_count`` per ``product_code`` and ``customer_id``, covering at least the hot keys."""

    product: DataFrame
    customer: DataFrame


def product_sales(
    sales: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate units sold and revenue per stock code. Supports streaming input.

    A product's list price is its maximum sale price, and its description comes from the first line
    at that price. Revenue values all units at the list price. ``by`` gives additional grouping
    columns, and ``extra_aggs`` gives additional aggregates keyed by output column name.
    """
    highest_price_first = struct(-col("price"), "src_pos")
    products = sales.groupBy(col("stock_code").alias("code"), *by).agg(
        min_by("description", highest_price_first).alias("description"),
        F.max("price").alias("unit_price"),
        F.sum("quantity").alias("total_quantity_sold"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return products.withColumn(
        "total_revenue", col("total_quantity_sold") * col("unit_price")
    )


def accumulate_product_sales(increments: DataFrame, num_subsets: int) -> DataFrame:
    """Compute cumulative ``product_sales`` per ``SUBSET_COL`` from each subset's ``increments``.

    Each increment aggregates the sales that a subset adds to a product, and is treated as a single
    sale in that subset and all larger ones. Rows are exploded only after the shuffle.
    ``line_count`` is also summed.
    """
    sales = increments.repartition("code").select(
        col(SUBSET_COL).alias("src_pos"),
        col("code").alias("stock_code"),
        "description",
        col("unit_price").alias("price"),
        col("total_quantity_sold").alias("quantity"),
        "line_count",
        explode(sequence(SUBSET_COL, lit(num_subsets - 1))).alias(SUBSET_COL),
    )
    return product_sales(sales, by=[SUBSET_COL], line_count=F.sum("line_count"))


def build_product_dimension(sales: DataFrame) -> DataFrame:
    """Select ``code``, ``description`` and ``unit_price`` from ``product_sales``."""
    return product_sales(sales).select(PRODUCT.schema.names)


def synthesize_customers(
    customers: DataFrame, seed: int = DEFAULT_SEED, carry: Sequence[str] = ()
) -> DataFrame:
    """Add synthetic contact details to ``id`` and ``country`` rows, keeping ``carry`` columns."""
    with_contacts = customers.withColumns(contact_details(col("id"), seed))
    return with_contacts.select(*CUSTOMER.schema.names, *carry)


def build_customer_dimension(
    sales: DataFrame, seed: int = DEFAULT_SEED, **extra_aggs: Column
) -> DataFrame:
    """Build one row per customer id, taking the country from their first sale in file order.

    ``extra_aggs`` gives additional per-customer aggregates keyed by output column name.
    """
    customers = sales.groupBy(col("customer_id").alias("id")).agg(
        min_by("country", "src_pos").alias("country"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return synthesize_customers(customers, seed, carry=[*extra_aggs])


def build_invoice_fact(sales: DataFrame) -> DataFrame:
    """Build the invoice fact table from sales that already have an ``id`` column."""
    product_code = col("stock_code").alias("product_code")
    return sales.select("id", "invoice_date", "customer_id", product_code, "quantity")


def count_lines_by_join_key(
    invoice: DataFrame, customer: DataFrame, product: DataFrame
) -> LineCounts | None:
    """Count lines for both ``star_join`` keys in one pass; None if either join can broadcast."""
    measure_dimensions_concurrently(product, customer)
    if fits_broadcast(product) or fits_broadcast(customer):
        return None
    return LineCounts(
        *count_skewed_values(invoice, ["product_code", "customer_id"], "line_count")
    )


def star_join(
    invoice: DataFrame,
    customer: DataFrame | None = None,
    product: DataFrame | None = None,
    counts: LineCounts | None = None,
) -> DataFrame:
    """Inner join invoice lines to the given dimensions, dropping lines with unmatched keys.

    Precomputed ``counts`` let each join to a large dimension skip its skew detection pass.
    """
    lines = invoice
    product_count_source, customer_count_source = counts or (invoice, invoice)
    join = partial(
        lookup_join, spread_by="id", counted_in="line_count" if counts else None
    )
    if product is not None and customer is not None:
        measure_dimensions_concurrently(product, customer)
    if product is not None:
        lines = join(
            lines,
            product,
            "product_code",
            count_on=product_count_source,
            dimension_key="code",
        )
    if customer is not None:
        lines = join(
            lines,
            customer,
            "customer_id",
            count_on=customer_count_source,
            dimension_key="id",
        )
    return lines


def ordered_star_join(
    invoice: DataFrame, customer: DataFrame, product: DataFrame
) -> DataFrame:
    """Return ``star_join`` range-partitioned and sorted by customer, date, product and id.

    The result has one row per sort key. Lines are ordered before the customer columns are joined.
    """
    sort_cols = ("customer_id", "invoice_date", "product_code", "id")
    measure_dimensions_concurrently(product, customer)
    if fits_broadcast(product) and fits_broadcast(customer):
        lines = star_join(invoice.repartitionByRange(*sort_cols), customer, product)
        return last_per_key(lines, sort_cols, "id").sortWithinPartitions(*sort_cols)
    customer_lookup = customer.withColumnRenamed("id", "customer_id")
    return ordered_lookup_join(
        star_join(invoice, product=product), customer_lookup, sort_cols, invoice
    )


def line_revenue() -> Column:
    """Return quantity times the product's list price, which may differ from the price paid."""
    return col("quantity") * col("unit_price")
