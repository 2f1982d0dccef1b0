"""Run the ten retail questions by number and compare star schema and wide model results."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.operators.retail import star_questions as on_star
from tallyhouse.operators.retail import wide_questions as on_wide
from tallyhouse.operators.retail.star import StarSchema
from tallyhouse.operators.retail.wide import WideModel
from tallyhouse.session import create_local_df, run_concurrently

QUESTION_NUMBERS = range(1, 11)


class QuestionParams(NamedTuple):
    """Parameters for the ten questions. The defaults are those of the standard question suite."""

    invoice_id: int = 206648
    customer_id: int = 14607
    start: datetime = datetime(2011, 11, 8)
    end: datetime = datetime(2012, 11, 8)
    top: int = 100
    postcode: str = "51524"


def run_star_question(
    star: StarSchema, question: int, ask: QuestionParams = QuestionParams()
) -> DataFrame:
    """Run the given question (1 to 10) against the star schema."""
    query_fn, *args = {
        1: (on_star.invoice_email, ask.invoice_id),
        2: (on_star.get_latest_purchase, ask.customer_id),
        3: (on_star.get_purchases_between, ask.customer_id, ask.start, ask.end),
        4: (on_star.get_purchase_history, ask.customer_id),
        5: (on_star.get_top_customers, ask.top),
        6: (on_star.get_average_order_value,),
        7: (on_star.get_revenue_by_day,),
        8: (on_star.get_units_by_product,),
        9: (on_star.get_revenue_by_product,),
        10: (on_star.get_invoices_by_postcode, ask.postcode),
    }[question]
    return query_fn(star, *args)


def run_wide_question(
    model: WideModel, question: int, ask: QuestionParams = QuestionParams()
) -> DataFrame:
    """Run the given question (1 to 10) against the wide model."""
    wide = model.customer_invoice
    query_fn, *args = {
        1: (on_wide.get_invoice_email_wide, wide, ask.invoice_id),
        2: (on_wide.get_latest_purchase_wide, wide, ask.customer_id),
        3: (
            on_wide.get_purchases_between_wide,
            wide,
            ask.customer_id,
            ask.start,
            ask.end,
        ),
        4: (on_wide.get_purchase_history_wide, wide, ask.customer_id),
        5: (on_wide.get_customer_spend_wide, wide),
        6: (on_wide.get_customer_totals_wide, wide),
        7: (on_wide.get_revenue_by_day_wide, model.daily_revenue),
        8: (on_wide.get_units_by_product_wide, model.product_sale_counts),
        9: (on_wide.get_revenue_by_product_wide, model.product_revenue),
        10: (on_wide.get_invoices_by_postcode_wide, wide, ask.postcode),
    }[question]
    return query_fn(*args)


class ComparisonResult(NamedTuple):
    left_rows: int
    right_rows: int
    agree: bool


def compare_rows(left_df: DataFrame, right_df: DataFrame) -> ComparisonResult:
    """Compare two DataFrames as multisets of rows, ignoring column names and row order."""
    columns = [f"column_{index}" for index in range(len(left_df.columns))]
    tagged_df = left_df.toDF(*columns).withColumn("is_left", lit(True))
    tagged_df = tagged_df.union(right_df.withColumn("is_left", lit(False)))
    counts_df = tagged_df.groupBy(columns).agg(
        count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
    )
    mismatch_count = count_if(col("left") != col("right"))
    totals = (
        counts_df.agg(F.sum("left"), F.sum("right"), mismatch_count).fillna(0).first()
    )
    return ComparisonResult(totals[0], totals[1], totals[2] == 0)


def _compare_question(
    star: StarSchema, model: WideModel, question: int, ask: QuestionParams
) -> ComparisonResult:
    star_df = run_star_question(star, question, ask)
    wide_df = run_wide_question(model, question, ask)
    if question not in (5, 6):
        return compare_rows(star_df, wide_df)
    columns = ("id", "total_expenditure", "line_count")[: len(wide_df.columns)]
    totals_dfs = [
        on_star.customer_expenditure(star).select(*columns),
        wide_df.toDF(*columns),
    ]
    if question == 5:
        totals_dfs = [on_star.top_k_by_expenditure(df, ask.top) for df in totals_dfs]
    return ComparisonResult(
        star_df.count(), wide_df.count(), compare_rows(*totals_dfs).agree
    )


def compare_questions(
    star: StarSchema, model: WideModel, ask: QuestionParams = QuestionParams()
) -> DataFrame:
    """Return one row per ``question`` with both models' row counts and an ``agree`` flag.

    Questions 5 and 6 are defined differently in the two models. Question 5 is compared on the top
    customers' totals, and question 6 on every customer's total and line count.
    """
    spark = star.invoice.sparkSession
    comparisons = [
        partial(_compare_question, star, model, number, ask)
        for number in QUESTION_NUMBERS
    ]
    results = dict(zip(QUESTION_NUMBERS, run_concurrently(spark, comparisons)))
    return create_local_df(
        spark,
        [(question, *result) for question, result in results.items()],
        "question int, star_rows bigint, wide_rows bigint, agree boolean",
    )
