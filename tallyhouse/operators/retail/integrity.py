"""Integrity checks for orphaned keys and null group keys, which drop rows in joins and rollups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from tallyhouse.operators.retail.star import StarSchema
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import CUSTOMER, INVOICE, PRODUCT
from tallyhouse.session import create_local_df

# Maps each check name to the table it validates.
INTEGRITY_CHECKS = {
    "invoice_without_customer": INVOICE,
    "invoice_without_product": INVOICE,
    "invoice_without_date": INVOICE,
    "customer_without_invoice": CUSTOMER,
    "product_without_invoice": PRODUCT,
    "product_without_description": PRODUCT,
}


def _find_orphan_invoices(
    invoice: DataFrame, foreign_key: str, dimension: DataFrame, primary_key: str
) -> DataFrame:
    dimension_keys = dimension.select(col(primary_key).alias(foreign_key))
    return lookup_join(
        invoice, dimension_keys, foreign_key, spread_by="id", how="left_anti"
    )


def _find_unreferenced_dimension_rows(
    dimension: DataFrame, primary_key: str, invoice: DataFrame, foreign_key: str
) -> DataFrame:
    return dimension.join(
        invoice.select(col(foreign_key).alias(primary_key)).distinct(),
        primary_key,
        "left_anti",
    )


def find_integrity_violations(star: StarSchema) -> DataFrame:
    """Return the ``check_name`` and ``row_key`` of each violation. A row may fail several checks."""
    product, customer, invoice = star
    violations_by_check = {
        "invoice_without_customer": _find_orphan_invoices(
            invoice, "customer_id", customer, "id"
        ),
        "invoice_without_product": _find_orphan_invoices(
            invoice, "product_code", product, "code"
        ),
        "invoice_without_date": invoice.where(isnull("invoice_date")),
        "customer_without_invoice": _find_unreferenced_dimension_rows(
            customer, "id", invoice, "customer_id"
        ),
        "product_without_invoice": _find_unreferenced_dimension_rows(
            product, "code", invoice, "product_code"
        ),
        "product_without_description": product.where(isnull("description")),
    }
    violation_keys = (
        violations.select(
            lit(check).alias("check_name"),
            col(INTEGRITY_CHECKS[check].key[0]).cast("string").alias("row_key"),
        )
        for check, violations in violations_by_check.items()
    )
    return reduce(DataFrame.unionByName, violation_keys)


def summarize_checks(star: StarSchema, violations: DataFrame) -> DataFrame:
    """Return ``checked_rows`` and ``failed_rows`` for every check, including those that passed."""
    row_counts = {name: table.count() for name, table in star._asdict().items()}
    checks = create_local_df(
        violations.sparkSession,
        [(check, row_counts[table.name]) for check, table in INTEGRITY_CHECKS.items()],
        "check_name string, checked_rows bigint",
    )
    violation_counts = violations.groupBy("check_name").agg(
        count("*").alias("failed_rows")
    )
    return checks.join(violation_counts, "check_name", "left").fillna(0, "failed_rows")
