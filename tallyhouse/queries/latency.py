"""Latency analysis of the two data models, based on the load test request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import latency
from tallyhouse.schemas import QUERY_TIMINGS
from tallyhouse.sources.tables import read_table

SQL_REQUESTS = """(
    SELECT *, floor(elapsed_ms) AS ms FROM query_timings
    WHERE isfinite(elapsed_ms) AND elapsed_ms >= 0
)"""


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per query, data model, instance and load level."""
    return latency.latency_summary(read_table(spark, data_dir, QUERY_TIMINGS))


LATENCY_SUMMARY_SQL = f"""
    SELECT query_name, system_name, instance_name, load_level,
           count(*) AS requests, avg(ms) AS mean_ms
    FROM {SQL_REQUESTS} GROUP BY ALL
"""


def latency_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean latency of the star schema and the wide model, including the speedup."""
    return latency.compare_models(read_table(spark, data_dir, QUERY_TIMINGS))


LATENCY_MODEL_COMPARISON_SQL = f"""
    SELECT query_name, load_level, avg(ms) FILTER (system_name = 'star') AS star_ms,
           avg(ms) FILTER (system_name = 'wide') AS wide_ms, star_ms / nullif(wide_ms, 0) AS speedup
    FROM {SQL_REQUESTS} WHERE system_name IN ('star', 'wide') GROUP BY query_name, load_level
"""


def latency_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on concurrent load, per query and data model."""
    return latency.fit_load_response(read_table(spark, data_dir, QUERY_TIMINGS))


LATENCY_LOAD_FIT_SQL = f"""
    SELECT query_name, system_name, count(*) AS requests,
           if(count(DISTINCT load_level) > 1, regr_intercept(ms, load_level), NULL) AS base_ms,
           if(count(DISTINCT load_level) > 1, regr_slope(ms, load_level), NULL) AS ms_per_request
    FROM {SQL_REQUESTS} GROUP BY ALL
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per query, data model and load level."""
    return latency.estimate_percentiles(read_table(spark, data_dir, QUERY_TIMINGS))
