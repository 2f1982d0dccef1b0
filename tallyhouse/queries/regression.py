"""Linear regression queries on the labeled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.linalg import regression
from tallyhouse.plans.regression import apply_model, fit_model
from tallyhouse.queries.inputs import FEATURES, new_output_path
from tallyhouse.schemas import REGRESSION_SAMPLES
from tallyhouse.sources.tables import read_table, table_path


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal equation terms ``X^T X`` and ``X^T y`` over all valid samples."""
    return regression.compute_normal_equations(
        read_table(spark, data_dir, REGRESSION_SAMPLES), FEATURES
    )


NORMAL_EQUATIONS_SQL = f"""
    WITH cells AS (
        SELECT features, label, unnest(range({FEATURES}))::INTEGER AS i, unnest(features) AS x
        FROM regression_samples
        WHERE len(features) = {FEATURES} AND isfinite(label)
          AND len([v FOR v IN features IF isfinite(v)]) = {FEATURES}
    )
    SELECT 'xx' AS term, i, j, sum(x * y) AS value
    FROM (SELECT i, x, unnest(range({FEATURES}))::INTEGER AS j, unnest(features) AS y FROM cells)
    GROUP BY i, j
    UNION ALL SELECT 'xy', i, 0, sum(x * label) FROM cells GROUP BY i
"""


def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on all valid samples and return the saved coefficients."""
    return fit_model(
        spark,
        table_path(data_dir, REGRESSION_SAMPLES),
        new_output_path(spark),
        FEATURES,
    )


def regression_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with Huber loss, which is robust to label outliers, and return the saved coefficients."""
    samples_path = table_path(data_dir, REGRESSION_SAMPLES)
    return fit_model(spark, samples_path, new_output_path(spark), FEATURES, robust=True)


def linear_regression_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one least-squares model per ``model_key``, flagging groups with no unique solution."""
    samples = read_table(spark, data_dir, REGRESSION_SAMPLES)
    return regression.fit_linear_regression_by_key(samples, FEATURES, ["model_key"])


def regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then score every sample with the saved model."""
    samples_path = table_path(data_dir, REGRESSION_SAMPLES)
    model_path = new_output_path(spark)
    fit_model(spark, samples_path, model_path, FEATURES)
    return apply_model(spark, samples_path, model_path)


def regression_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the held-out metrics for each fold."""
    return regression.cross_validate(
        read_table(spark, data_dir, REGRESSION_SAMPLES), FEATURES
    )
