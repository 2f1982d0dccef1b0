"""Input tables, readers and staging helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import new_scratch_path
from tallyhouse.operators.retail.cleaning import clean_sales
from tallyhouse.operators.retail.star import StarSchema
from tallyhouse.operators.skew import repartition_small_input
from tallyhouse.schemas import (
    CUSTOMER,
    CUSTOMER_CHANGES,
    CUSTOMER_INVOICE,
    INVOICE,
    MEASUREMENT_LINES,
    PRODUCT,
    RETAIL_LINES,
    ROLLUP_LISTING,
    Table,
)
from tallyhouse.sources.quarantine import filter_well_formed
from tallyhouse.sources.records import parse_measurements
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.text import write_lines

SHOP_PRODUCTS = PRODUCT._replace(name="shop_products")
SHOP_CUSTOMERS = CUSTOMER._replace(name="shop_customers")
SHOP_INVOICES = INVOICE._replace(name="shop_invoices")
SHOP_CUSTOMER_CHANGES = CUSTOMER_CHANGES._replace(name="shop_customer_changes")
STORE_WIDE_ROWS = CUSTOMER_INVOICE._replace(name="store_wide_rows")
STORE_ROLLUPS = ROLLUP_LISTING._replace(name="store_rollups")

MINIMUM_QUALITY = 0.25
MATRIX_WIDTH = 64
FEATURES = 10


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw retail export."""
    return clean_sales(read_table(spark, data_dir, RETAIL_LINES))


def read_shop_star(spark: SparkSession, data_dir: str) -> StarSchema:
    tables = (SHOP_PRODUCTS, SHOP_CUSTOMERS, SHOP_INVOICES)
    return StarSchema._make(read_table(spark, data_dir, table) for table in tables)


def read_for_parsing(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a text table with enough partitions to parse it on all cores."""
    return repartition_small_input(read_table(spark, data_dir, table))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the temperature readings, dropping malformed lines."""
    return filter_well_formed(
        parse_measurements(read_for_parsing(spark, data_dir, MEASUREMENT_LINES))
    )


def new_output_path(spark: SparkSession) -> str:
    """Return a path in shared scratch storage that does not exist yet."""
    return f"{new_scratch_path(spark, 'query')}/output"


def write_text_files(
    lines: DataFrame, keep_order: bool = False, header: str | None = None
) -> str:
    """Stage lines as text files for a file-to-file job and return their path."""
    path = new_output_path(lines.sparkSession)
    write_lines(lines, path, keep_order, header)
    return path
