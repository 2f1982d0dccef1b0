"""Column expressions for dense and sparse vectors.

A dense vector is an ``array<double>`` without nulls. A sparse vector is a struct of ``size``,
``indices`` (the ascending 0-based positions of the non-zero elements) and ``entries`` (their
values).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_position,
    array_remove,
    array_size,
    format_string,
    get,
    lit,
    raise_error,
    sequence,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Dot products with up to this many terms are unrolled into one sum, which supports codegen and is
# several times faster than an interpreted higher-order function. Longer sums generate methods that
# are too large for the JVM to JIT-compile.
MAX_UNROLLED_TERMS = 12


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _with_size_check(left_size: Column, right_size: Column, product: Column) -> Column:
    message = format_string(
        "Cannot multiply vectors of sizes %d and %d", left_size, right_size
    )
    return when(left_size != right_size, raise_error(message)).otherwise(product)


def is_sparse(values: Column) -> Column:
    """Return whether at least half of a dense vector's elements are zero, including ``-0.0``."""
    return 2 * array_size(array_remove(values, 0.0)) <= array_size(values)


def to_sparse(values: Column) -> Column:
    """Convert a dense vector to a sparse vector."""
    positions = sequence(lit(0), array_size(values))
    return struct(
        array_size(values).alias("size"),
        F.filter(positions, lambda index: get(values, index) != 0).alias("indices"),
        array_remove(values, 0.0).alias("entries"),
    )


def nnz(sparse: Column) -> Column:
    """Return the number of non-zero elements in a sparse vector."""
    return array_size(sparse["entries"])


def sparse_get(sparse: Column, index: Column | int) -> Column:
    """Return the element at ``index``, or null (not 0) if no value is stored there."""
    position = array_position(sparse["indices"], lit(index)).cast("int")
    return get(sparse["entries"], position - 1)


def dot_dense(left: Column, right: Column, width: int | None = None) -> Column:
    """Compute the dot product of two dense vectors. Pass ``width`` to allow faster, unrolled code."""
    if width is None or width > MAX_UNROLLED_TERMS:
        product = _array_sum(zip_with(left, right, lambda a, b: a * b))
    else:
        unrolled_sum = sum(
            (left[index] * right[index] for index in range(width)), lit(0.0)
        )
        product = _with_size_check(array_size(left), lit(width), unrolled_sum)
    return _with_size_check(array_size(left), array_size(right), product)


def dot_constant(values: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of a dense vector and constant weights."""
    nonzero_weights = [
        (index, float(weight)) for index, weight in enumerate(weights) if weight != 0
    ]
    if len(nonzero_weights) > MAX_UNROLLED_TERMS:
        # Use one string literal, constant-folded into an array, instead of one literal per weight.
        weights_str = ";".join(repr(float(weight)) for weight in weights)
        return dot_dense(values, split(lit(weights_str), ";").cast("array<double>"))
    unrolled_sum = sum(
        (values[index] * weight for index, weight in nonzero_weights), lit(0.0)
    )
    return _with_size_check(array_size(values), lit(len(weights)), unrolled_sum)


def dot_sparse_dense(sparse: Column, dense: Column) -> Column:
    """Compute the dot product of a sparse and a dense vector, using only the non-zero entries."""
    products = zip_with(
        sparse["indices"], sparse["entries"], lambda i, value: value * dense[i]
    )
    return _with_size_check(sparse["size"], array_size(dense), _array_sum(products))


def dot_sparse_sparse(left: Column, right: Column) -> Column:
    """Compute the dot product of two sparse vectors, which is 0 if they share no indices."""
    common_indices = array_intersect(left["indices"], right["indices"])
    products = transform(
        common_indices, lambda i: sparse_get(left, i) * sparse_get(right, i)
    )
    return _with_size_check(left["size"], right["size"], _array_sum(products))
