"""Test that loads and merges are idempotent, order-independent and restartable."""

from __future__ import annotations

from datetime import date

import pytest
from tallyhouse.operators.retail.wide_questions import get_invoices_by_postcode_wide
from tallyhouse.plans import merges, wide_store
from tallyhouse.schemas import CUSTOMER, CUSTOMER_CHANGES, DAILY_REVENUE, PRODUCT
from tests.support import rows, write_file


def test_load_csv_keeps_last_row_per_key(spark, tmp_path, output):
    lines = ["invoice_date,daily_revenue", "2011-11-07,15", "2011-11-07,13"]
    path = write_file(tmp_path / "daily.csv", lines)
    stored_df = wide_store.load_csv(spark, path, output, DAILY_REVENUE)
    assert rows(stored_df) == [(date(2011, 11, 7), 13)]
