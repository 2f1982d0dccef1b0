"""Monthly temperature aggregates over readings that meet a quality threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from tallyhouse.operators.linalg.lines import fit_lines
from tallyhouse.operators.skew import PART, SkewedKeys

MONTH_KEYS = ("year", "month")
BASE_YEAR = 2000


def has_quality(minimum_quality: float) -> Column:
    return col("quality") >= minimum_quality


def filter_by_quality(readings: DataFrame, minimum_quality: float) -> DataFrame:
    """Return the readings with a quality of at least ``minimum_quality``."""
    return readings.where(has_quality(minimum_quality))


def average_by_month(readings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute the ``readings`` count and ``average_temperature`` per year and month."""
    return readings.groupBy(*MONTH_KEYS, *extra_keys).agg(
        count("*").alias("readings"), avg("temperature").alias("average_temperature")
    )


def compute_monthly_average(readings: DataFrame, minimum_quality: float) -> DataFrame:
    """Filter readings by quality, then apply ``average_by_month``. Supports streaming input."""
    return average_by_month(filter_by_quality(readings, minimum_quality))


def repartition_by_month(
    readings: DataFrame, readings_per_file: int | None = None
) -> DataFrame:
    """Repartition readings by year and month, and sort each partition by the same keys.

    Set ``readings_per_file`` to split large months across multiple files.
    """
    if readings_per_file is None:
        return readings.repartition(*MONTH_KEYS).sortWithinPartitions(*MONTH_KEYS)
    salted = SkewedKeys(readings, MONTH_KEYS, readings_per_file).split(
        readings, "src_pos"
    )
    return (
        salted.repartition(*MONTH_KEYS, PART)
        .sortWithinPartitions(*MONTH_KEYS)
        .select(readings.columns)
    )


def fit_temperature_trend(averages: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Fit a linear trend to each calendar month's yearly averages, weighting all years equally.

    ``slope`` is the change per year and ``intercept`` is the fitted value for ``base_year``.
    """
    years_since_base = col("year").cast("double") - base_year
    trend = fit_lines(averages, ["month"], years_since_base, col("average_temperature"))
    return trend.withColumnRenamed("points", "years")
