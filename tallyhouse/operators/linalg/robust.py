"""Linear regression with the Huber loss, which is robust to outliers in the labels.

The loss for a residual r is r^2/2 up to a threshold and linear beyond it. It is convex and
piecewise quadratic, so Newton's method converges in a few passes, but can overshoot far from the
minimum. Iteratively reweighted least squares (IRLS) always descends, but slowly. Each pass
therefore evaluates several blends of the two steps and keeps the one with the lowest loss.

Steps are computed in a basis in which the features are orthonormal, so they remain accurate even
when the features are nearly collinear.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.linalg.outer_products import to_numpy_matrix, sum_arrays
from tallyhouse.operators.linalg.regression import (
    factorize_samples,
    solve_coefficients,
    filter_valid_samples,
)
from tallyhouse.session import cached

# Weights for the outliers' contribution to the Hessian approximation, ranging from nearly a Newton
# step to exactly an IRLS step.
_BLEND_WEIGHTS = (1e-4, 1e-2, 1e-1, 1.0)


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge within the maximum number of passes."""


class _LossEvaluation(NamedTuple):
    """The loss, negative gradient (``downhill``) and curvature at a coefficient vector."""

    coefficients: np.ndarray
    loss: float
    downhill: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, blend_weight: float) -> np.ndarray:
        hessian = self.inlier_curvature + blend_weight * self.outlier_curvature
        return np.linalg.solve(hessian, self.downhill)


def _compute_batch_loss_terms(
    x: np.ndarray, residuals: np.ndarray, threshold: float
) -> np.ndarray:
    """Return one batch's contribution to a ``_LossEvaluation`` as a flat array."""
    clipped = np.clip(residuals, -threshold, threshold)
    is_outlier = clipped != residuals
    inliers, outliers = x[~is_outlier], x[is_outlier]
    weighted = outliers * (clipped[is_outlier] / residuals[is_outlier])[:, None]
    loss = clipped @ (residuals - clipped / 2)
    return np.concatenate(
        [loss, clipped @ x, inliers.T @ inliers, weighted.T @ outliers], axis=None
    )


def _evaluate_candidates(
    samples: DataFrame,
    basis: np.ndarray,
    candidates: Sequence[np.ndarray],
    threshold: float,
) -> list[_LossEvaluation]:
    """Evaluate all candidate coefficients in one pass over the samples."""
    width = len(candidates[0])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                to_numpy_matrix(batch["features"], width) @ basis,
                batch["label"].to_numpy(),
            )
            sums = [
                _compute_batch_loss_terms(x, y - x @ candidate, threshold)
                for candidate in candidates
            ]
            yield pa.record_batch({"sums": [np.concatenate(sums)]})

    totals = (
        sum_arrays(samples.mapInArrow(compute_partial_sums, "sums array<double>"))
        .first()
        .sums
    )
    return [
        _LossEvaluation(
            candidate,
            sums[0],
            sums[1 : width + 1],
            *sums[width + 1 :].reshape(2, width, width),
        )
        for candidate, sums in zip(
            candidates, np.reshape(totals, (len(candidates), -1))
        )
    ]


def _has_converged(
    evaluation: _LossEvaluation, threshold: float, tolerance: float
) -> bool:
    """Check whether a Newton step's relative change to the predictions is within ``tolerance``."""
    metric = evaluation.inlier_curvature + evaluation.outlier_curvature
    step = evaluation.step(_BLEND_WEIGHTS[0])
    squared_scale = max(
        evaluation.coefficients @ metric @ evaluation.coefficients, threshold**2
    )
    return step @ metric @ step <= tolerance**2 * squared_scale


def fit_huber_regression(
    samples: DataFrame,
    width: int,
    threshold: float = 2.0,
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> list[float]:
    """Return the coefficients that minimize the total Huber loss; empty if no sample is valid."""
    with cached(
        filter_valid_samples(samples, width).select("features", "label")
    ) as valid_samples:
        factor = factorize_samples(valid_samples, width)
        if not solve_coefficients(factor):
            return []
        basis, candidates = np.linalg.inv(factor.triangle[:-1, :-1]), [
            factor.triangle[:-1, -1]
        ]
        for _ in range(max_passes):
            evaluations = _evaluate_candidates(
                valid_samples, basis, candidates, threshold
            )
            # Near the minimum, losses differ only by rounding error; prefer the most Newton-like step.
            min_loss = min(result.loss for result in evaluations)
            best = next(
                result
                for result in evaluations
                if result.loss <= min_loss * (1 + 1e-13)
            )
            if _has_converged(best, threshold, tolerance):
                return (basis @ best.coefficients).tolist()
            candidates = [
                best.coefficients + best.step(weight) for weight in _BLEND_WEIGHTS
            ]
    raise ConvergenceError(
        f"The robust fit did not converge within {max_passes} passes"
    )
