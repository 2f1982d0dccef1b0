"""Test the retail and latency reports against hand-calculated results."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from tallyhouse.operators import latency
from tallyhouse.operators.measurements import fit_temperature_trend
from tallyhouse.operators.retail import reports
from tallyhouse.schemas import QUERY_TIMINGS
from tallyhouse.session import create_local_df
from tests.support import assert_close, rows

# This local time does not exist in America/New_York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture(scope="module")
def timings(spark):
    requests = [
        *(
            ("star", 1, elapsed)
            for elapsed in (0.9, 1.9, 5.2, None, -1.0, math.nan, math.inf)
        ),
        ("star", 101, 52.5),
        ("wide", 1, 0.7),
    ]
    started_at = DST_GAP_TIMESTAMP.replace(second=59)
    records = [
        (index, started_at, "q1", system, "1", load, elapsed)
        for index, (system, load, elapsed) in enumerate(requests)
    ]
    return create_local_df(spark, records, QUERY_TIMINGS.schema)


def test_latencies_are_truncated_to_milliseconds_before_averaging(timings):
    assert rows(latency.latency_summary(timings))[0] == ("q1", "star", "1", 1, 3, 2.0)


def test_speedup_is_null_for_missing_or_zero_latency(timings):
    assert rows(latency.compare_models(timings)) == [
        ("q1", 1, 2.0, 0.0, None),
        ("q1", 101, 52.0, None, None),
    ]


def test_load_response_fit_requires_two_load_levels(timings):
    fits = rows(latency.fit_load_response(timings))
    assert_close(fits, [("q1", "star", 4, 1.5, 0.5), ("q1", "wide", 1, None, None)])


def test_minute_aggregation_ignores_session_time_zone(timings, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert rows(latency.aggregate_by_minute(timings))[0] == (
        DST_GAP_TIMESTAMP,
        "star",
        "1",
        4,
        14.5,
        52.0,
    )


def test_temperature_trend_intercept_is_at_base_year(spark):
    records = [(2001, 1, 5.5), (2003, 1, 6.5), (2001, 2, 9.0)]
    averages_df = create_local_df(
        spark, records, "year int, month int, average_temperature double"
    )
    assert_close(
        rows(fit_temperature_trend(averages_df)), [(1, 2, 5.0, 0.5), (2, 1, None, None)]
    )


def test_price_elasticity_equals_demand_curve_exponent(spark):
    demand = [("falls", price, 64 // price**2) for price in (1, 2, 4)]
    lines = [*demand, *[("one price", 2, 5)] * 3, ("rare", 1, 1), ("rare", 2, 2)]
    sales_df = create_local_df(
        spark, lines, "stock_code string, price int, quantity int"
    )
    elasticity_df = reports.estimate_price_elasticity(sales_df, minimum_lines=3)
    assert_close(rows(elasticity_df), [("falls", 3, math.log(64), -2.0)])
