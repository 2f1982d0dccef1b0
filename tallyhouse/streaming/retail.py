"""Streaming jobs that update the retail tables from export files and invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.operators.retail.cleaning import clean_sales, add_validation_outcome
from tallyhouse.operators.retail.star import (
    count_lines_by_join_key,
    product_sales,
    star_join,
)
from tallyhouse.operators.retail.wide import daily_totals, denormalize, to_wide_schema
from tallyhouse.schemas import (
    CUSTOMER_INVOICE,
    DATE,
    LONG,
    PRICE,
    STRING,
    TOTAL,
    define_table,
)
from tallyhouse.session import cached
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.retail_export import parse_export
from tallyhouse.streaming.sink import (
    StreamingJob,
    add_stored_totals,
    append,
    start_table_sink,
    make_idempotent_writer,
    upsert_batch,
)

EXPORT_RECORDS = "export_records"
MALFORMED = "malformed"
PRODUCT_SALES = define_table(
    "product_sales",
    ("code",),
    code=STRING,
    description=STRING,
    unit_price=PRICE,
    total_quantity_sold=LONG,
    total_revenue=TOTAL,
)
DAILY_TOTALS = define_table(
    "daily_totals",
    ("invoice_date",),
    invoice_date=DATE,
    line_count=LONG,
    daily_revenue=TOTAL,
)


def ingest_export_stream(
    lines: DataFrame, store: str, interval: str | None = None
) -> StreamingJob:
    """Parse and validate streamed CSV lines and append them to ``export_records`` exactly once.

    Valid sales go to the ``outcome=kept`` partition. The other partitions form the quarantine: one
    per cleaning rule, plus ``outcome=malformed``, whose records retain their raw text in ``line``.
    """
    outcome = when(col("malformed"), MALFORMED).otherwise(col("outcome"))
    records = (
        add_validation_outcome(parse_export(lines))
        .withColumn("outcome", outcome)
        .drop("malformed")
    )
    return append(records, store, EXPORT_RECORDS, interval, partition_by=["outcome"])


def maintain_product_sales(
    raw_df: DataFrame, store: str, interval: str | None = None
) -> StreamingJob:
    """Incrementally update ``product_sales``. A higher price restates a product's total revenue."""
    return start_table_sink(
        product_sales(clean_sales(raw_df)), store, PRODUCT_SALES, interval
    )


def maintain_wide_table(
    invoice: DataFrame,
    customer: DataFrame,
    product: DataFrame,
    store: str,
    interval: str | None = None,
) -> StreamingJob:
    """Enrich streamed invoice lines and upsert them into ``customer_invoice``.

    The joins run as a batch job on each micro-batch so that skewed join keys can be detected and
    split. A single pass over the micro-batch finds the hot keys for both products and customers.
    """

    def enrich_and_upsert(target: KeyedTable, batch: DataFrame, batch_id: int) -> None:
        key_counts = count_lines_by_join_key(batch, customer, product)
        upsert_batch(
            target, denormalize(batch, customer, product, counts=key_counts), batch_id
        )

    return start_table_sink(
        invoice, store, CUSTOMER_INVOICE, interval, enrich_and_upsert
    )


def maintain_daily_totals(
    invoice: DataFrame,
    customer: DataFrame,
    product: DataFrame,
    store: str,
    interval: str | None = None,
) -> StreamingJob:
    """Incrementally update ``daily_totals``. Late lines update the totals for their invoice date.

    Each micro-batch is joined and aggregated as a batch job, then added exactly once to the stored
    totals of the affected dates.
    """
    customer_ids = customer.select("id")
    prices = product.select("code", "unit_price")

    def merge_batch(target: KeyedTable, batch: DataFrame, label: str) -> None:
        batch_totals = daily_totals(
            to_wide_schema(star_join(batch, customer_ids, prices))
        )
        with cached(add_stored_totals(target, batch_totals)) as updated_totals:
            target.upsert(updated_totals, label=label)

    return start_table_sink(
        invoice, store, DAILY_TOTALS, interval, make_idempotent_writer(merge_batch)
    )
