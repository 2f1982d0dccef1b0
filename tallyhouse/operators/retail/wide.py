"""The wide model: the star schema denormalized into one table, plus three rollups of that table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.folders import materialize
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.retail.star import (
    SUBSET_COL,
    LineCounts,
    StarSchema,
    ordered_star_join,
    star_join,
)
from tallyhouse.operators.skew import materialize_dimension, lookup_join
from tallyhouse.schemas import (
    CUSTOMER_DETAIL_TYPES,
    CUSTOMER_INVOICE,
    DAILY_REVENUE,
    INVOICE,
    LINE_TOTAL,
    PRODUCT_REVENUE,
    PRODUCT_SALE_COUNTS,
    Table,
)

_WIDE_COLUMN_NAMES = {
    "id": "invoice_id",
    **{name: f"product_{name}" for name in ("quantity", "description", "unit_price")},
    **{name: f"customer_{name}" for name in CUSTOMER_DETAIL_TYPES},
}


class Rollups(NamedTuple):
    daily_revenue: DataFrame
    product_revenue: DataFrame
    product_sale_counts: DataFrame


class WideModel(NamedTuple):
    customer_invoice: DataFrame
    daily_revenue: DataFrame
    product_revenue: DataFrame
    product_sale_counts: DataFrame


def add_line_total(wide: DataFrame) -> DataFrame:
    """Set ``invoice_total`` to the quantity times the product's unit price."""
    return wide.withColumn(
        "invoice_total", col("product_quantity") * col("product_unit_price")
    )


def to_wide_schema(lines_df: DataFrame) -> DataFrame:
    """Rename the columns of a star join to their wide model names and add line totals."""
    return add_line_total(lines_df.withColumnsRenamed(_WIDE_COLUMN_NAMES))


def denormalize(
    invoice_df: DataFrame,
    customer_df: DataFrame,
    product_df: DataFrame,
    extra_columns: Sequence[str] = (),
    in_key_order: bool = False,
    counts: LineCounts | None = None,
) -> DataFrame:
    """Build ``customer_invoice`` by inner joining invoice lines to customers and products.

    ``extra_columns`` lists additional columns of ``product_df`` to keep. With ``in_key_order`` the
    result is range-partitioned, sorted and deduplicated by the table's key; otherwise ``counts`` is
    passed to ``star_join``.
    """
    schema = StructType(
        [*CUSTOMER_INVOICE.schema, *(product_df.schema[name] for name in extra_columns)]
    )
    if in_key_order:
        lines_df = ordered_star_join(
            conform_to_schema(invoice_df, INVOICE.schema), customer_df, product_df
        )
    else:
        lines_df = star_join(invoice_df, customer_df, product_df, counts)
    return conform_to_schema(to_wide_schema(lines_df), schema)


def denormalize_subsets(
    stars: Sequence[StarSchema],
    max_invoice_ids: Sequence[int | None],
    counts: LineCounts,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the wide tables and daily revenue for nested subsets of one export, smallest first.

    Each smaller subset contains the lines of the largest up to its entry in ``max_invoice_ids``
    (None for an empty subset) and has the same customer details. Only product attributes differ, so
    the largest subset's lines, described by ``counts``, are eagerly joined once for all subsets.
    """
    *smaller_stars, (product_df, customer_df, invoice_df) = stars
    override_cols = [
        (f"_description_{index}", f"_price_{index}")
        for index in range(len(smaller_stars))
    ]
    for star, (description_col, price_col) in zip(smaller_stars, override_cols):
        # Null means "same as the largest subset"; the array keeps a null description distinct.
        subset_product_df = star.product.select(
            "code", array("description"), "unit_price"
        )
        overrides = {
            description_col: nullif(col(description_col), array("description")),
            price_col: nullif(col(price_col), col("unit_price")),
        }
        product_df = product_df.join(
            subset_product_df.toDF("code", description_col, price_col).hint("merge"),
            "code",
            "left",
        )
        product_df = product_df.withColumns(overrides)
    product_df = materialize_dimension(product_df) if smaller_stars else product_df
    joined_df = denormalize(
        invoice_df, customer_df, product_df, [*chain(*override_cols)], counts=counts
    )
    wide = materialize(joined_df, "wide", compact=True)

    subset_dfs, subset_prices = [], []
    for max_id, (description_col, price_col) in zip(
        max_invoice_ids, override_cols, strict=True
    ):
        is_in_subset = col("invoice_id") <= lit(max_id)
        product_attrs = {
            "product_description": coalesce(
                description_col, array("product_description")
            )[0],
            "product_unit_price": coalesce(price_col, "product_unit_price"),
        }
        subset_dfs.append(
            add_line_total(wide.where(is_in_subset).withColumns(product_attrs))
        )
        subset_prices.append(when(is_in_subset, product_attrs["product_unit_price"]))
    daily_dfs = (
        _compute_daily_revenue_by_subset(wide, subset_prices)
        if smaller_stars
        else [daily_revenue(wide)]
    )
    return [
        conform_to_schema(df, CUSTOMER_INVOICE.schema) for df in (*subset_dfs, wide)
    ], daily_dfs


def _compute_daily_revenue_by_subset(
    wide: DataFrame, prices: Sequence[Column]
) -> list[DataFrame]:
    """Eagerly compute daily revenue for each smaller subset and then ``wide`` itself, in one pass.

    ``prices`` holds one price column per smaller subset, which is null for lines outside it.
    """
    exploded_prices = posexplode(array(*prices, "product_unit_price")).alias(
        SUBSET_COL, "product_unit_price"
    )
    lines_df = wide.select("invoice_date", "product_quantity", exploded_prices)
    totals_df = add_line_total(lines_df.where(isnotnull("product_unit_price")))
    daily_df = materialize(daily_revenue(totals_df, by=[SUBSET_COL]), "days")
    return [
        daily_df.where(col(SUBSET_COL) == index).drop(SUBSET_COL)
        for index in range(len(prices) + 1)
    ]


def _group_by_day(wide: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    dated_df = wide.where(isnotnull("invoice_date"))
    return dated_df.groupBy(col("invoice_date").cast("date").alias("invoice_date"), *by)


def daily_totals(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``line_count`` and ``daily_revenue`` per calendar day, excluding null dates.

    ``by`` lists additional grouping columns.
    """
    return _group_by_day(wide, by).agg(
        count("*").alias("line_count"), F.sum("invoice_total").alias("daily_revenue")
    )


def daily_revenue(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    schema = StructType([*DAILY_REVENUE.schema, *(wide.schema[name] for name in by)])
    return conform_to_schema(daily_totals(wide, by), schema)


def aggregate_product_totals(wide: DataFrame) -> DataFrame:
    """Aggregate revenue and units sold per product, excluding null descriptions."""
    described_df = wide.where(isnotnull("product_description"))
    return described_df.groupBy("product_code", "product_description").agg(
        F.sum("invoice_total").alias("product_total_revenue"),
        F.sum("product_quantity").alias("product_total_quantity_sold"),
    )


def product_revenue(wide: DataFrame) -> DataFrame:
    return conform_to_schema(aggregate_product_totals(wide), PRODUCT_REVENUE.schema)


def product_sale_counts(wide: DataFrame) -> DataFrame:
    return conform_to_schema(aggregate_product_totals(wide), PRODUCT_SALE_COUNTS.schema)


def rollups(wide: DataFrame) -> Rollups:
    """Eagerly compute all three rollups in one aggregation. No customer columns are required."""
    day_keys = ["invoice_date"]
    product_keys = ["product_code", "product_description"]
    dated_df = wide.withColumn("invoice_date", col("invoice_date").cast("date"))
    totals_df = dated_df.groupingSets(
        [day_keys, product_keys], *day_keys, *product_keys
    ).agg(
        F.sum("invoice_total").alias("product_total_revenue"),
        F.sum("product_quantity").alias("product_total_quantity_sold"),
    )
    totals_df = materialize(totals_df, "rollups")
    daily_df = totals_df.dropna(subset=day_keys).withColumnRenamed(
        "product_total_revenue", "daily_revenue"
    )
    product_totals_df = totals_df.where(isnotnull("product_description"))
    return Rollups(
        conform_to_schema(daily_df, DAILY_REVENUE.schema),
        conform_to_schema(product_totals_df, PRODUCT_REVENUE.schema),
        conform_to_schema(product_totals_df, PRODUCT_SALE_COUNTS.schema),
    )


def apply_price_increases(
    wide: DataFrame, product_df: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Reprice and return the wide rows whose product has a higher ``unit_price`` in ``product_df``.

    The result includes the previous total as ``old_total`` and the other columns of ``product_df``.
    With ``keep_others`` all rows are returned, and ``raised`` flags the repriced ones.
    """
    how = "left" if keep_others else "inner"
    joined_df = lookup_join(
        wide, product_df, "product_code", "invoice_id", how, dimension_key="code"
    )
    is_increase = col("unit_price") > col("product_unit_price")
    result_df = (
        joined_df.withColumn("raised", is_increase)
        if keep_others
        else joined_df.where(is_increase)
    )
    new_price = when(is_increase, col("unit_price")).otherwise(
        col("product_unit_price")
    )
    updates = {"old_total": col("invoice_total"), "product_unit_price": new_price}
    return add_line_total(result_df.withColumns(updates)).drop("unit_price")


def find_products_with_price_increase(
    wide: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Return the rows of ``product_df`` priced higher than at least one matching wide row."""
    min_price = F.min("product_unit_price").alias("lowest")
    min_prices_df = wide.groupBy(col("product_code").alias("code")).agg(min_price)
    joined_df = product_df.join(min_prices_df.hint("merge"), "code")
    return joined_df.where(col("unit_price") > col("lowest")).select(product_df.columns)


def apply_product_updates(wide: DataFrame, product_df: DataFrame) -> DataFrame:
    """Return all wide rows, updating the price and description where the price has increased."""
    description = when(col("raised"), col("description")).otherwise(
        col("product_description")
    )
    updated_df = apply_price_increases(wide, product_df, keep_others=True).withColumn(
        "product_description", description
    )
    return conform_to_schema(updated_df, CUSTOMER_INVOICE.schema)


def summarize_repricing_by_day(
    repriced_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return the repriced line count and old and new revenue for each day of a refreshed rollup."""
    revenue_increase = F.sum(col("invoice_total") - col("old_total")).alias("rise")
    increases_df = _group_by_day(repriced_df).agg(
        count("*").alias("lines"), revenue_increase
    )
    return daily_df.join(increases_df, "invoice_date", "left").select(
        "invoice_date",
        coalesce("lines", lit(0)).alias("changed_lines"),
        (col("daily_revenue") - coalesce("rise", lit(0))).alias("old_revenue"),
        col("daily_revenue").alias("new_revenue"),
    )


def get_latest_customer_details(changes_df: DataFrame) -> DataFrame:
    """Return the latest non-null value of each detail per ``customer_id``, or null if never set."""
    change_order = struct("changed_at", "change_id")
    latest_values = (
        max_by(name, when(isnotnull(name), change_order))
        for name in CUSTOMER_DETAIL_TYPES
    )
    return (
        changes_df.groupBy("customer_id")
        .agg(*latest_values)
        .toDF("customer_id", *CUSTOMER_DETAIL_TYPES)
    )


def apply_customer_changes(wide: DataFrame, details_df: DataFrame) -> DataFrame:
    """Apply the output of ``get_latest_customer_details`` and return only the changed wide rows."""
    joined_df = lookup_join(wide, details_df, "customer_id", spread_by="invoice_id")
    updates = {
        f"customer_{name}": coalesce(name, f"customer_{name}")
        for name in CUSTOMER_DETAIL_TYPES
    }
    has_changed = reduce(
        or_, (~value.eqNullSafe(col(name)) for name, value in updates.items())
    )
    return joined_df.where(has_changed).withColumns(updates).select(wide.columns)


def reconcile_rollups(wide: DataFrame, rollups_df: DataFrame) -> DataFrame:
    """Report mismatches between stored rollups and the wide table, using one aggregation.

    ``rollups_df`` has the columns ``table_name``, ``row_key`` and ``amount``. A key's ``status`` is
    the first that applies: ``missing`` (not stored), ``orphan`` (no wide rows), ``duplicate``
    (stored more than once) or ``differs`` (amounts do not match).
    """

    def build_contribution(table: Table, key: Column, amount_col: str) -> Column:
        expected = col(amount_col).cast(LINE_TOTAL).alias("expected")
        return struct(
            lit(table.name).alias("table_name"), key.alias("row_key"), expected
        )

    product_key = when(isnotnull("product_description"), col("product_code"))
    contributions = array(
        build_contribution(
            DAILY_REVENUE,
            col("invoice_date").cast("date").cast("string"),
            "invoice_total",
        ),
        build_contribution(PRODUCT_REVENUE, product_key, "invoice_total"),
        build_contribution(PRODUCT_SALE_COUNTS, product_key, "product_quantity"),
    )
    stored_df = rollups_df.select(
        "table_name", "row_key", "amount", lit(1).alias("listed")
    )
    combined_df = (
        wide.select(inline(contributions))
        .dropna(subset="row_key")
        .unionByName(stored_df, True)
    )
    totals_df = combined_df.groupBy("table_name", "row_key").agg(
        count("listed").alias("stored_rows"),
        F.sum("amount").alias("stored_amount"),
        F.sum("expected").alias("expected_amount"),
    )
    row_count, stored, expected = map(col, totals_df.columns[2:])
    status = (
        when(row_count == 0, "missing")
        .when(isnull(expected), "orphan")
        .when(row_count > 1, "duplicate")
        .when(~stored.eqNullSafe(expected), "differs")
    )
    drift = (coalesce(stored, lit(0)) - coalesce(expected, lit(0))).alias("drift")
    report_df = totals_df.select(
        *totals_df.columns[:2],
        status.alias("status"),
        row_count,
        stored,
        expected,
        drift,
    )
    return report_df.dropna(subset="status")
