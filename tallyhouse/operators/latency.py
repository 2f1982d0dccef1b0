"""Latency reports over a read load test log, which has one row per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, try_divide, when, window

from tallyhouse.functions.parsing import is_finite
from tallyhouse.operators.linalg.lines import fit_lines
from tallyhouse.operators.profile import estimate_quantiles

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Doubles this large have no fractional part and may overflow the bigint that ``floor`` returns.
_MAX_EXACT_INTEGER = 2.0**53


def filter_valid_timings(timings: DataFrame) -> DataFrame:
    """Keep requests whose ``elapsed_ms`` is non-null, finite and non-negative."""
    elapsed = col("elapsed_ms")
    return timings.where((elapsed >= 0) & is_finite(elapsed))


def _floor_elapsed_ms() -> Column:
    elapsed = col("elapsed_ms")
    return when(elapsed < _MAX_EXACT_INTEGER, floor(elapsed).cast("double")).otherwise(
        elapsed
    )


def latency_summary(timings: DataFrame) -> DataFrame:
    """Return request count and mean floored latency per query, model, instance and load level."""
    grouped = filter_valid_timings(timings).groupBy(
        "query_name", "system_name", "instance_name", "load_level"
    )
    return grouped.agg(
        count("*").alias("requests"), avg(_floor_elapsed_ms()).alias("mean_ms")
    )


def compare_models(timings: DataFrame) -> DataFrame:
    """Return each model's mean latency and the wide-over-star speedup per query and load level."""
    system = col("system_name")
    requests = filter_valid_timings(timings).where(system.isin("star", "wide"))
    means = requests.groupBy("query_name", "load_level").agg(
        avg(when(system == "star", _floor_elapsed_ms())).alias("star_ms"),
        avg(when(system == "wide", _floor_elapsed_ms())).alias("wide_ms"),
    )
    return means.withColumn("speedup", try_divide("star_ms", "wide_ms"))


def fit_load_response(timings: DataFrame) -> DataFrame:
    """Fit a linear regression of floored latency on concurrency for each query and model."""
    keys = ["query_name", "system_name"]
    fits = fit_lines(
        filter_valid_timings(timings), keys, col("load_level"), _floor_elapsed_ms()
    )
    return fits.toDF(*keys, "requests", "base_ms", "ms_per_request")


def estimate_percentiles(timings: DataFrame) -> DataFrame:
    """Estimate median and tail latency per query, model and load level."""
    keys = ["query_name", "system_name", "load_level"]
    estimates = estimate_quantiles(
        filter_valid_timings(timings), keys, "elapsed_ms", PERCENTILES
    )
    return estimates.select(*keys, col("count").alias("requests"), *PERCENTILES)


def aggregate_by_minute(timings: DataFrame) -> DataFrame:
    """Aggregate request count and latency per minute, model and instance. Supports streaming."""
    minute_window = window("started_at", "1 minute")
    grouped = filter_valid_timings(timings).groupBy(
        minute_window, "system_name", "instance_name"
    )
    aggregated = grouped.agg(
        count("*").alias("requests"),
        avg(_floor_elapsed_ms()).alias("mean_ms"),
        F.max(_floor_elapsed_ms()).alias("max_ms"),
    )
    return aggregated.select(
        col("window.start").alias("window_start"), *aggregated.columns[1:]
    )
