"""Ordinary least squares.

Samples have ``features``, an array of ``width`` doubles, and a ``label``. A single pass reduces them
to a QR factor, whose size depends only on the width, and the coefficients are solved from it.
Per-key models use the normal equations instead, since Spark can aggregate X^T X and X^T y. There is
no regularization and no implicit intercept: include a constant feature to fit one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions.parsing import all_finite, is_finite
from tallyhouse.functions.vectors import dot_constant, dot_dense
from tallyhouse.operators.linalg.factors import QRFactor, factors_by_part, merge_factors
from tallyhouse.operators.linalg.outer_products import (
    to_numpy_matrix,
    sum_outer_products,
    expand_upper_triangle,
    explode_upper_triangle,
)
from tallyhouse.session import create_local_df

# With X^T X scaled to a unit diagonal, linear dependence leaves an eigenvalue on the order of the
# summation error, which reaches 3e-12 of the largest when a task sums a million copies of a few
# rows. Features with a condition number of 10,000 keep all eigenvalues above 1e-9 of the largest.
SINGULAR_EIGENVALUE_RATIO = 1e-10


class SingularSystemError(ValueError):
    """Raised when the features are linearly dependent, so there is no unique solution."""


def filter_valid_features(samples: DataFrame, width: int) -> DataFrame:
    """Keep samples with exactly ``width`` features, all non-null and finite."""
    return samples.where(
        (array_size("features") == width) & all_finite(col("features"))
    )


def filter_valid_samples(samples: DataFrame, width: int) -> DataFrame:
    """Keep samples with valid features and a finite label."""
    return filter_valid_features(samples, width).where(is_finite(col("label")))


def build_augmented_vectors(samples: DataFrame, width: int) -> DataFrame:
    """Return valid samples with ``values`` = [X y], whose outer products give X^T X and X^T y."""
    values = array_append("features", col("label"))
    return filter_valid_samples(samples, width).withColumn("values", values)


def _sum_sample_outer_products(
    samples: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    return sum_outer_products(build_augmented_vectors(samples, width), width + 1, keys)


def solve_normal_equations_batch(
    upper_triangles: np.ndarray, width: int
) -> list[list[float] | None]:
    """Return the coefficients for each packed Gram matrix of [X y], or None for a singular system."""
    sums = expand_upper_triangle(upper_triangles, width + 1)
    xx = sums[:, :width, :width]
    xy = sums[:, :width, width]
    # Scale to a unit diagonal so the rank check is independent of feature scale.
    scale = np.sqrt(np.diagonal(xx, axis1=1, axis2=2))
    valid_indices = np.flatnonzero(
        ((scale > 0) & np.isfinite(scale) & np.isfinite(xy)).all(axis=1)
    )
    scale = scale[valid_indices]
    scaled_xx = xx[valid_indices] / scale[:, :, None] / scale[:, None, :]
    eigenvalues = np.linalg.eigvalsh(scaled_xx)
    is_full_rank = eigenvalues[:, 0] > SINGULAR_EIGENVALUE_RATIO * eigenvalues[:, -1]
    rhs = (xy[valid_indices] / scale)[is_full_rank, :, None]
    solutions = (
        np.linalg.solve(scaled_xx[is_full_rank], rhs)[:, :, 0] / scale[is_full_rank]
    )
    solutions_by_index = dict(
        zip(valid_indices[is_full_rank].tolist(), solutions.tolist())
    )
    return [solutions_by_index.get(index) for index in range(len(sums))]


def compute_normal_equations(
    samples: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the normal equations as rows: term ``xx`` for all of X^T X, ``xy`` (j = 0) for X^T y."""
    entries = explode_upper_triangle(
        _sum_sample_outer_products(samples, width, keys), width + 1, keys
    )
    i, j = col("i"), col("j")

    def make_cell(term: str, row: Column, column: Column) -> Column:
        return struct(lit(term).alias("term"), row.alias("i"), column.alias("j"))

    cells = (
        when(j == width, array(make_cell("xy", i, lit(0))))
        .when(i == j, array(make_cell("xx", i, j)))
        .otherwise(array(make_cell("xx", i, j), make_cell("xx", j, i)))
    )
    return entries.where(i < width).select(*keys, inline(cells), "value")


def factorize_samples(samples: DataFrame, width: int) -> QRFactor:
    """Reduce all valid samples to a single QR factor."""
    factors = factors_by_part(build_augmented_vectors(samples, width), width, lit(0))
    return merge_factors(factors.values(), width)


def solve_coefficients(factor: QRFactor) -> list[float]:
    """Return a factor's coefficients, or an empty list if it has no samples.

    Raises ``SingularSystemError`` if there is no unique solution.
    """
    coefficients = factor.solve()
    if coefficients is None and factor.samples:
        raise SingularSystemError(
            f"{factor.samples} samples have linearly dependent features"
        )
    return coefficients or []


def fit_linear_regression(samples: DataFrame, width: int) -> list[float]:
    """Return the least-squares coefficients for all valid samples; empty if there are none."""
    return solve_coefficients(factorize_samples(samples, width))


def fit_linear_regression_by_key(
    samples: DataFrame, width: int, keys: Sequence[str]
) -> DataFrame:
    """Fit one model per key, returned as ``width`` rows. ``singular`` groups have null coefficients.

    The systems are solved on the executors, one Arrow batch at a time. The normal equations square
    the condition number, so a group with a condition number above 10,000 may be flagged as singular.
    """

    @arrow_udf("array<double>")
    def solve_batch(upper_triangles: pa.Array) -> pa.Array:
        stacked = to_numpy_matrix(upper_triangles, (width + 1) * (width + 2) // 2)
        return pa.array(
            solve_normal_equations_batch(stacked, width), pa.list_(pa.float64())
        )

    models = _sum_sample_outer_products(samples, width, keys).withColumn(
        "model", solve_batch("upper")
    )
    indexed = models.withColumn(
        "feature_index", explode(sequence(lit(0), lit(width - 1)))
    )
    return indexed.select(
        *keys,
        "feature_index",
        get("model", col("feature_index")).alias("coefficient"),
        col("vectors").alias("samples"),
        isnull("model").alias("singular"),
    )


def coefficients_to_df(
    spark: SparkSession, coefficients: Sequence[float | None]
) -> DataFrame:
    """Convert coefficients to a DataFrame of ``feature_index`` and ``coefficient``."""
    return create_local_df(
        spark, enumerate(coefficients), "feature_index int, coefficient double"
    )


def predict(samples: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    """Add ``prediction`` to each sample with valid features. Non-finite labels are set to null."""
    label = col("label")
    return filter_valid_features(samples, len(coefficients)).withColumns(
        {
            "label": when(is_finite(label), label),
            "prediction": dot_constant(col("features"), coefficients),
        }
    )


def cross_validate(samples: DataFrame, width: int, folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation, returning the ``rmse`` and ``r2`` for each held-out fold.

    Folds are assigned by ``sample_id``, so duplicates never leak between the training and test sets.
    QR factors are mergeable, so one pass trains all models and a second pass evaluates them.
    """
    rows = filter_valid_samples(samples, width)
    rows = rows.withColumn("fold", pmod("sample_id", lit(folds)).cast("int"))
    # Only one small factor per fold is collected, and one model per fold is broadcast below.
    # Samples with a null ID belong to no fold and are included in every training set.
    factors = factors_by_part(
        build_augmented_vectors(rows, width), width, coalesce("fold", lit(-1))
    )

    def train_excluding_fold(fold: int) -> tuple[int, int, list[float] | None]:
        train_factor = merge_factors(
            (factors[other] for other in factors if other != fold), width
        )
        return fold, train_factor.samples, train_factor.solve()

    models = create_local_df(
        samples.sparkSession,
        map(train_excluding_fold, factors),
        "fold int, train_samples bigint, model array<double>",
    )
    residual = col("label") - dot_dense(col("features"), col("model"), width)
    residuals = rows.join(broadcast(models), "fold").withColumn("error", residual)
    mse = avg(col("error") * col("error"))
    labels_vary = F.min("label") < F.max("label")
    return residuals.groupBy("fold", "train_samples").agg(
        count("*").alias("test_samples"),
        sqrt(mse).alias("rmse"),
        when(labels_vary, 1 - try_divide(mse, var_pop("label"))).alias("r2"),
    )
