"""Simple linear regression per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_slope, when


def fit_lines(df: DataFrame, keys: Sequence[str], x: Column, y: Column) -> DataFrame:
    """Regress y on x per key, returning the number of ``points``, the ``intercept`` and the ``slope``.

    Intercept and slope are null if x has fewer than two distinct values. The fit is a single
    aggregation with map-side combining.
    """
    points = df.select(
        *keys, x.cast("double").alias("_x"), y.cast("double").alias("_y")
    )
    x_varies = F.min("_x") < F.max("_x")
    return points.groupBy(*keys).agg(
        count("*").alias("points"),
        when(x_varies, regr_intercept("_y", "_x")).alias("intercept"),
        when(x_varies, regr_slope("_y", "_x")).alias("slope"),
    )
