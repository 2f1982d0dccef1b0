"""Jobs to fit, save, load and apply a linear regression model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.linalg.regression import (
    fit_linear_regression,
    coefficients_to_df,
    predict,
)
from tallyhouse.operators.linalg.robust import fit_huber_regression
from tallyhouse.schemas import REGRESSION_SAMPLES
from tallyhouse.sources.tables import read_parquet
from tallyhouse.sources.versions import publish_version, read_latest_version


def fit_model(
    spark: SparkSession, samples: str, model: str, width: int, robust: bool = False
) -> DataFrame:
    """Fit a linear model to the valid samples in a Parquet dataset and save its coefficients.

    Uses least squares, or the Huber loss if ``robust`` is set. If the features are linearly
    dependent, the job fails and the previously saved model remains the current version.
    """
    fit_fn = fit_huber_regression if robust else fit_linear_regression
    coefficients = fit_fn(read_parquet(spark, samples, REGRESSION_SAMPLES), width)
    return publish_version(coefficients_to_df(spark, coefficients).coalesce(1), model)


def read_model(spark: SparkSession, model: str) -> list[float]:
    """Load the saved model's coefficients, ordered by feature index."""
    rows = (
        read_latest_version(spark, model)
        .select("feature_index", "coefficient")
        .collect()
    )
    if not rows:
        raise ValueError(f"The model at {model} was fitted to no samples")
    return [coefficient for _, coefficient in sorted(rows)]


def apply_model(spark: SparkSession, samples: str, model: str) -> DataFrame:
    """Return the saved model's ``prediction`` for each sample with valid features, labelled or not."""
    predictions_df = predict(
        read_parquet(spark, samples, REGRESSION_SAMPLES), read_model(spark, model)
    )
    return predictions_df.select("sample_id", "label", "prediction")
