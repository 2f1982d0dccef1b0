"""Validation rules that filter a raw export and record why rows are rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tallyhouse.operators.ordering import add_row_index

OUTCOME_KEPT = "kept"
# Columns that must be non-null and columns that must be positive, each mapped to its rejection
# reason. Rules are evaluated in this order. Description and date are nullable.
REQUIRED_COLUMN_RULES = {
    "invoice_no": "missing_invoice",
    "stock_code": "missing_stock_code",
    "customer_id": "missing_customer",
    "country": "missing_country",
    "price": "missing_price",
    "quantity": "missing_quantity",
}
POSITIVE_COLUMN_RULES = {
    "price": "price_not_positive",
    "quantity": "quantity_not_positive",
}


def drop_incomplete_rows(raw_df: DataFrame) -> DataFrame:
    """Drop rows in which a required column is null. Empty strings do not count as missing."""
    for name in REQUIRED_COLUMN_RULES:
        raw_df = raw_df.where(isnotnull(name))
    return raw_df


def filter_positive_sales(raw_df: DataFrame) -> DataFrame:
    """Drop returns, write-offs and giveaways: rows without a positive price and quantity."""
    for name in POSITIVE_COLUMN_RULES:
        raw_df = raw_df.where(col(name) > 0)
    return raw_df


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Return the valid sales rows. All predicates are pushed down to the scan."""
    return filter_positive_sales(drop_incomplete_rows(raw_df))


def add_validation_outcome(raw_df: DataFrame) -> DataFrame:
    """Add ``outcome``: the first rule a row fails, or ``kept`` if ``clean_sales`` retains it."""
    rejection_reasons = [
        *(
            when(isnull(name), outcome)
            for name, outcome in REQUIRED_COLUMN_RULES.items()
        ),
        *(
            when(col(name) <= 0, outcome)
            for name, outcome in POSITIVE_COLUMN_RULES.items()
        ),
    ]
    return raw_df.withColumn("outcome", coalesce(*rejection_reasons, lit(OUTCOME_KEPT)))


def assign_invoice_ids(raw_df: DataFrame, order_by: str = "src_pos") -> DataFrame:
    """Add ``id``, the 0-based row index in the export, treating each line as its own invoice.

    Call this before cleaning so that ids remain stable when rows are filtered or subsetted.
    """
    return add_row_index(raw_df, "id", order_by)


def clean_sales_with_ids(
    raw_df: DataFrame, exclude_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the valid sales rows with their invoice ids, dropping ``exclude_cols``.

    Rows are validated before ids are assigned, so columns needed only for validation can be
    dropped before the shuffle.
    """
    flagged = add_validation_outcome(raw_df).select(
        *raw_df.columns, (col("outcome") == OUTCOME_KEPT).alias("_is_sale")
    )
    return (
        assign_invoice_ids(flagged.drop(*exclude_cols))
        .where("_is_sale")
        .drop("_is_sale")
    )
