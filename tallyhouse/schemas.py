"""Schemas and primary keys for all input and stored tables.

Monetary columns use decimal types so that totals do not depend on partitioning.
Timestamps use TIMESTAMP_NTZ so that results do not depend on the session time zone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(14, 3)
LINE_TOTAL = DecimalType(25, 3)
TOTAL = DecimalType(38, 3)


class Table(NamedTuple):
    """A table definition: name, schema and primary key columns.

    Duplicate keys are resolved by last-write-wins. If ``newest_by`` names a version column, the row
    with the highest value is kept instead, which makes writes idempotent and order-independent.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    newest_by: str | None = None


def define_table(name: str, key: tuple[str, ...], /, **columns: DataType) -> Table:
    fields = [StructField(column, data_type) for column, data_type in columns.items()]
    return Table(name, StructType(fields), key)


# Input tables. ``src_pos`` is a record's unique source position and alone determines file order.

RETAIL_LINES = define_table(
    "retail_lines",
    ("src_pos",),
    src_pos=LONG,
    invoice_no=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=INT,
    invoice_date=TIMESTAMP_NTZ,
    price=PRICE,
    customer_id=LONG,
    country=STRING,
)
RETAIL_CSV_LINES = define_table(
    "retail_csv_lines", ("src_pos",), src_pos=LONG, line=STRING
)
MEASUREMENT_LINES = define_table(
    "measurement_lines", ("src_pos",), src_pos=LONG, line=STRING
)
AUTHOR_LINES = define_table("author_lines", ("src_pos",), src_pos=LONG, line=STRING)
BOOK_LINES = define_table("book_lines", ("src_pos",), src_pos=LONG, line=STRING)
MATRIX_LINES = define_table("matrix_lines", ("src_pos",), src_pos=LONG, line=STRING)
VECTOR_LINES = define_table("vector_lines", ("src_pos",), src_pos=LONG, line=STRING)
DOCUMENTS = define_table("documents", ("doc_id",), doc_id=LONG, text=STRING)
REGRESSION_SAMPLES = define_table(
    "regression_samples",
    (),
    sample_id=LONG,
    model_key=LONG,
    features=ArrayType(DOUBLE),
    label=DOUBLE,
)
QUERY_TIMINGS = define_table(
    "query_timings",
    ("request_id",),
    request_id=LONG,
    started_at=TIMESTAMP_NTZ,
    query_name=STRING,
    system_name=STRING,
    instance_name=STRING,
    load_level=INT,
    elapsed_ms=DOUBLE,
)

# Star schema: two dimension tables and one fact table, with one invoice row per purchase line.

PRODUCT = define_table(
    "product", ("code",), code=STRING, description=STRING, unit_price=PRICE
)
CUSTOMER = define_table(
    "customer",
    ("id",),
    id=LONG,
    email=STRING,
    phone_number=STRING,
    country=STRING,
    postcode=STRING,
    house_number=STRING,
    has_loyalty_card=BOOLEAN,
)
INVOICE = define_table(
    "invoice",
    ("id",),
    id=LONG,
    invoice_date=TIMESTAMP_NTZ,
    customer_id=LONG,
    product_code=STRING,
    quantity=INT,
)
STAR_TABLES = (PRODUCT, CUSTOMER, INVOICE)

# Customer change records. A null attribute means the value is unchanged.
CUSTOMER_DETAIL_TYPES = {
    field.name: field.dataType for field in CUSTOMER.schema if field.name != "id"
}
CUSTOMER_CHANGES = define_table(
    "customer_changes",
    ("change_id",),
    change_id=LONG,
    changed_at=TIMESTAMP_NTZ,
    customer_id=LONG,
    **CUSTOMER_DETAIL_TYPES,
)

# Wide model: one denormalised table and three rollups derived from it.

CUSTOMER_INVOICE = define_table(
    "customer_invoice",
    ("customer_id", "invoice_date", "product_code", "invoice_id"),
    invoice_id=LONG,
    invoice_date=TIMESTAMP_NTZ,
    customer_id=LONG,
    product_code=STRING,
    product_quantity=INT,
    customer_email=STRING,
    customer_phone_number=STRING,
    customer_country=STRING,
    customer_postcode=STRING,
    customer_house_number=STRING,
    customer_has_loyalty_card=BOOLEAN,
    product_description=STRING,
    product_unit_price=PRICE,
    invoice_total=LINE_TOTAL,
)
DAILY_REVENUE = define_table(
    "daily_revenue", ("invoice_date",), invoice_date=DATE, daily_revenue=TOTAL
)
PRODUCT_REVENUE = define_table(
    "product_revenue",
    ("product_code",),
    product_code=STRING,
    product_total_revenue=TOTAL,
    product_description=STRING,
)
PRODUCT_SALE_COUNTS = define_table(
    "product_sale_counts",
    ("product_code",),
    product_code=STRING,
    product_total_quantity_sold=LONG,
    product_description=STRING,
)
ROLLUP_TABLES = (DAILY_REVENUE, PRODUCT_REVENUE, PRODUCT_SALE_COUNTS)
WIDE_TABLES = (CUSTOMER_INVOICE, *ROLLUP_TABLES)
# Union of all three rollups. ``row_key`` is the date or the product code.
ROLLUP_LISTING = define_table(
    "rollups", (), table_name=STRING, row_key=STRING, amount=PRICE
)

RETAIL_TABLES = (*STAR_TABLES, *WIDE_TABLES)
