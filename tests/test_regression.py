"""Tests for linear models against NumPy least squares on the raw samples."""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tallyhouse.operators.linalg import regression
from tallyhouse.operators.linalg.robust import ConvergenceError, fit_huber_regression
from tallyhouse.plans.regression import fit_model, read_model
from tallyhouse.queries import regression as queries
from tallyhouse.queries.streams import stream_linear_regression
from tallyhouse.schemas import REGRESSION_SAMPLES
from tallyhouse.session import create_local_df
from tests.odd_tables import write_table
from tests.support import assert_close, column, rows

LINEAR_SAMPLES = [[1, 0], [1, 1], [1, 2], [1, 3]], [1, 3, 4, 8]
COLLINEAR_SAMPLES = [[1, 2], [2, 4], [3, 6]], [1, 2, 4]


def create_samples_df(spark, features, labels):
    samples = [(n, 1, list(x), y) for n, (x, y) in enumerate(zip(features, labels))]
    return create_local_df(spark, samples, REGRESSION_SAMPLES.schema)


def finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def least_squares(samples):
    """Return least-squares coefficients for the sample rows, or None if rank deficient."""
    x = np.array([row[2] for row in samples])
    y = np.array([row[3] for row in samples])
    coefficients, _, rank, _ = np.linalg.lstsq(x, y)
    return coefficients if rank == x.shape[1] else None


def reweighted_least_squares(x, y):
    """Compute a reference Huber fit by iteratively reweighted least squares (slow but simple)."""
    weights = np.ones(len(y))
    for _ in range(3000):
        coefficients = np.linalg.solve(
            x.T @ (x * weights[:, None]), x.T @ (y * weights)
        )
        weights = 2 / np.maximum(np.abs(y - x @ coefficients), 2)
    return coefficients


def test_constant_feature_acts_as_intercept(spark):
    samples_df = create_samples_df(spark, *LINEAR_SAMPLES)
    equations_df = regression.compute_normal_equations(samples_df, 2).orderBy(
        "term", "i", "j"
    )
    assert column(equations_df, "value") == [4, 6, 6, 14, 16, 35]
    assert regression.fit_linear_regression(samples_df, 2) == pytest.approx([0.7, 2.2])


def test_fit_handles_many_features_with_widely_varying_scales(spark):
    rng = np.random.default_rng(1)
    scales = np.logspace(-6, 6, 30)
    x = rng.normal(size=(200, 30)) * scales
    coefficients = rng.normal(size=30) / scales
    fitted = regression.fit_linear_regression(
        create_samples_df(spark, x, x @ coefficients), 30
    )
    np.testing.assert_allclose(fitted, coefficients, rtol=1e-8)


def test_fit_distinguishes_singular_from_ill_conditioned_with_many_duplicates(spark):
    rng = np.random.default_rng(4)
    u, _, vt = np.linalg.svd(rng.normal(size=(12, 10)), full_matrices=False)
    ill_conditioned = u @ np.diag(np.logspace(0, -4, 10)) @ vt
    data = [(0, list(x), x.sum(), 1) for x in ill_conditioned]
    for key in range(1, 9):
        data += [(key, list(x), 1.0, 30_000) for x in rng.normal(3, 2, (9, 10))]
    schema = "key int, features array<double>, label double, copies int"
    copy_index = explode(sequence(lit(1), "copies"))
    samples_df = (
        create_local_df(spark, data, schema)
        .repartition(8, "key")
        .withColumn("copy", copy_index)
    )

    models = rows(regression.fit_linear_regression_by_key(samples_df, 10, ["key"]))

    assert_close(models[:10], [(0, index, 1.0, 12, False) for index in range(10)], 1e-6)
    assert [singular for *_, singular in models[10:]] == [True] * 80


@pytest.mark.parametrize("robust", [False, True])
def test_collinear_features_raise_and_leave_stored_model_unchanged(
    spark, tmp_path, output, robust
):
    for name, samples in [("line", LINEAR_SAMPLES), ("collinear", COLLINEAR_SAMPLES)]:
        create_samples_df(spark, *samples).write.parquet(str(tmp_path / name))
    fit_model(spark, str(tmp_path / "line"), output, 2, robust)
    with pytest.raises(regression.SingularSystemError):
        fit_model(spark, str(tmp_path / "collinear"), output, 2, robust)
    assert read_model(spark, output) == pytest.approx([0.7, 2.2])


def test_cross_validation_handles_constant_labels_and_empty_training_set(spark):
    constant_label_df = regression.cross_validate(
        create_samples_df(spark, LINEAR_SAMPLES[0], [0.1] * 4), 2, folds=2
    )
    assert_close(rows(constant_label_df), [(0, 2, 2, 0.0, None), (1, 2, 2, 0.0, None)])
    single_fold_df = regression.cross_validate(
        create_samples_df(spark, *LINEAR_SAMPLES), 2, folds=1
    )
    assert rows(single_fold_df) == [(0, 0, 4, None, None)]


@pytest.mark.parametrize(
    ("noise", "wild_label"),
    [(0, 0), (1, 1e9), (50, 0)],
    ids=["exact", "absurd labels", "all noisy"],
)
def test_huber_regression_converges_on_exact_outlier_and_noisy_data(
    spark, noise, wild_label
):
    rng = np.random.default_rng(2)
    x = np.column_stack([np.ones(300), rng.normal(size=(300, 2))])
    y = x @ [1, -2, 3] + noise * rng.normal(size=300)
    y[:30] += wild_label
    fitted = fit_huber_regression(create_samples_df(spark, x, y).coalesce(2), 3)
    np.testing.assert_allclose(fitted, reweighted_least_squares(x, y), atol=1e-7)


def test_huber_regression_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        fit_huber_regression(
            create_samples_df(spark, LINEAR_SAMPLES[0], [1, 90, 4, 8]), 2, max_passes=1
        )


def add_large_offset(x):
    x[:, 1] += 100_000


def inject_outlier_row(x):
    x[-1, 1:] = 1e9


def make_features_collinear(x):
    x[:, 1] = x[:, 2] = x[:, 1] + 100_000


def exact_least_squares(x, y):
    """Solve the normal equations by Gauss-Jordan elimination with 80-digit precision."""
    with localcontext(prec=80):
        xy = np.vectorize(Decimal)(np.column_stack([x, y]))
        augmented = xy[:, :-1].T @ xy
        for pivot in range(len(augmented)):
            pivot_row = augmented[pivot] / augmented[pivot, pivot]
            augmented = augmented - np.outer(augmented[:, pivot], pivot_row)
            augmented[pivot] = pivot_row
    return augmented[:, -1].astype(float)


def test_rank_deficiency_is_detected_with_a_million_duplicate_rows(spark):
    distinct_df = create_samples_df(
        spark, np.random.default_rng(6).normal(3, 2, (9, 10)), [1.0] * 9
    )
    duplicated_df = distinct_df.withColumn(
        "copy", explode(sequence(lit(1), lit(120_000)))
    )
    assert regression.factorize_samples(duplicated_df, 10).solve() is None
