"""Least squares via tall-skinny QR (TSQR), which avoids the precision loss of forming X^T X.

Each task reduces its rows of [X y] to the R factor of their QR decomposition. Stacked R factors
reduce to another R factor, so they can be merged in a tree, across folds, and across micro-batches.
See Demmel, Grigori, Hoemmen and Langou, "Communication-optimal Parallel and Sequential QR and LU
Factorizations".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.linalg.outer_products import to_numpy_matrix
from tallyhouse.operators.skew import sketch_merge_salt

# With features scaled to unit norm, linear dependence leaves a singular value on the order of the
# rounding error, about 1e-15 times the largest.
SINGULAR_VALUE_RATIO = 1e-12

_ROWS_SCHEMA = "part int, samples bigint, values array<double>"


class QRFactor(NamedTuple):
    """A sample count and an R factor, ``triangle``, with the same Gram matrix as the samples' [X y].

    Columns are in the original feature order, so R is triangular only up to a column permutation.
    """

    samples: int
    triangle: np.ndarray

    def solve(self) -> list[float] | None:
        """Return the least-squares coefficients, or None if the features are linearly dependent."""
        r = self.triangle[:-1, :-1]
        rhs = self.triangle[:-1, -1]
        # Normalize the columns so the rank check is independent of feature scale.
        norms = np.hypot.reduce(r, axis=0)
        if self.samples < len(r) or not (
            norms.all() and np.isfinite(self.triangle).all()
        ):
            return None
        singular_values = np.linalg.svd(r / norms, compute_uv=False)
        is_full_rank = singular_values[-1] > SINGULAR_VALUE_RATIO * singular_values[0]
        return np.linalg.solve(r, rhs).tolist() if is_full_rank else None


def merge_factors(factors: Iterable[QRFactor], width: int) -> QRFactor:
    """Merge QR factors or raw row blocks with ``width`` features into a single factor."""
    factors = [*factors, QRFactor(0, np.zeros((width + 1, width + 1)))]
    rows = np.vstack([factor.triangle for factor in factors])
    # Order rows and features by descending magnitude so an outlier does not cost the rest precision.
    magnitudes = np.abs(rows)
    column_order = np.append(np.argsort(-magnitudes[:, :-1].max(axis=0)), width)
    r = np.linalg.qr(
        rows[np.ix_(np.argsort(-magnitudes.max(axis=1)), column_order)], mode="r"
    )
    return QRFactor(
        sum(factor.samples for factor in factors), r[:, np.argsort(column_order)]
    )


def _merge_by_part(
    batches: Iterable[pa.RecordBatch], width: int
) -> dict[int, QRFactor]:
    factors: dict[int, list[QRFactor]] = {}
    for batch in batches:
        parts = batch["part"].to_numpy()
        sample_counts = batch["samples"].to_numpy()
        rows = to_numpy_matrix(batch["values"], width + 1)
        for part in np.unique(parts).tolist():
            block = QRFactor(
                int(sample_counts[parts == part].sum()), rows[parts == part]
            )
            factors[part] = [merge_factors([*factors.get(part, []), block], width)]
    return {part: factor for part, (factor,) in factors.items()}


def _reduce_to_factors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each part to the rows of its R factor, storing the sample count on the first row."""
    for part, (num_samples, r) in _merge_by_part(batches, width).items():
        parts = np.full(width + 1, part, np.int32)
        counts = [num_samples] + [0] * width
        yield pa.record_batch({"part": parts, "samples": counts, "values": [*r]})


def factors_by_part(
    vectors: DataFrame, width: int, part: Column
) -> dict[int, QRFactor]:
    """Compute the QR factor of ``values`` (``width`` features and a label) for each ``part``.

    The factors are collected to the driver, so ``part`` should have low cardinality.
    """
    reducer = partial(_reduce_to_factors, width=width)
    rows = vectors.select(
        part.alias("part"), lit(1).cast("bigint").alias("samples"), "values"
    )
    by_task = rows.mapInArrow(reducer, _ROWS_SCHEMA).withColumn(
        "group", sketch_merge_salt(vectors.sparkSession)
    )
    by_group = by_task.repartition("group").mapInArrow(reducer, _ROWS_SCHEMA)
    return _merge_by_part(by_group.toArrow().to_batches(), width)
