"""Tests for the retail queries: result comparison and query plans."""

from __future__ import annotations

import pytest

from tallyhouse.operators.retail import star_questions
from tallyhouse.operators.retail.suite import (
    run_wide_question,
    compare_rows,
)
from tallyhouse.plans.wide_store import load_wide_model, read_wide_model
from tallyhouse.queries.inputs import read_shop_star
from tallyhouse.session import create_local_df
from tests.support import get_query_plan, rows


def test_compare_rows_counts_duplicates_and_is_null_safe(spark):
    def create_df(*values):
        return create_local_df(spark, zip(values), "value int")

    assert compare_rows(create_df(1, None, 1), create_df(None, 1, 1)) == (3, 3, True)
    assert compare_rows(create_df(1, 1, 2), create_df(1, 2, 2)) == (3, 3, False)
    assert compare_rows(create_df(), create_df()) == (0, 0, True)


def test_top_customers_query_avoids_global_sort_and_prunes_columns(spark, data_dir):
    plan = get_query_plan(
        star_questions.get_top_customers(read_shop_star(spark, data_dir))
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "invoice_date" not in plan and "description" not in plan
