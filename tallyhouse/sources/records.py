"""Parsers for the tab-separated inputs: measurements, authors, books, matrix rows and vectors.

Each parser takes a batch or streaming DataFrame with a ``line`` column. It preserves all rows and
columns and adds the parsed fields and a ``malformed`` flag. Lines are split on tabs with no quoting
or trimming, and extra fields are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, isnull, split, when

from tallyhouse.functions.parsing import (
    all_finite,
    with_pushdown_barrier,
    null_if_empty,
    parse_integer,
    parse_number,
    split_numbers,
)
from tallyhouse.schemas import INT
from tallyhouse.sources.quarantine import (
    STRICT_POLICY,
    MalformedInputError,
    QuarantinePolicy,
    apply_quarantine_policy,
)
from tallyhouse.sources.text import Paths, read_lines


def _field(index: int) -> Column:
    return get("_fields", index)


def _parse_fields(lines: DataFrame, **fields: Column) -> DataFrame:
    """Add ``fields`` (expressions over ``_field``) and flag the row as malformed if any is null."""
    split_df = lines.withColumn("_fields", split("line", "\t", len(fields) + 1))
    parsed = split_df.select(*lines.columns, with_pushdown_barrier(**fields))
    return parsed.withColumn(
        "malformed", reduce(or_, (isnull(name) for name in fields))
    )


def _validate_values(parsed: DataFrame, width: int | None) -> DataFrame:
    """Flag and null out ``values`` arrays that have non-finite elements or the wrong length."""
    is_valid = all_finite(col("values"))
    if width is not None:
        is_valid &= array_size("values") == width
    flagged_df = parsed.withColumn("malformed", ~is_valid)
    return flagged_df.withColumn("values", when(~col("malformed"), col("values")))


def parse_measurements(lines: DataFrame) -> DataFrame:
    """``year``, ``month`` and ``temperature`` as 32-bit integers, then a numeric ``quality``."""
    return _parse_fields(
        lines,
        year=parse_integer(_field(0), INT),
        month=parse_integer(_field(1), INT),
        temperature=parse_integer(_field(2), INT),
        quality=parse_number(_field(3)),
    )


def parse_authors(lines: DataFrame) -> DataFrame:
    """Parse an integer ``author_id`` and a non-empty ``name``."""
    return _parse_fields(
        lines, author_id=parse_integer(_field(0)), name=null_if_empty(_field(1))
    )


def parse_books(lines: DataFrame) -> DataFrame:
    """Parse an integer ``author_id``, a free-text ``year`` and a non-empty ``title``."""
    return _parse_fields(
        lines,
        author_id=parse_integer(_field(0)),
        year=_field(1),
        title=null_if_empty(_field(2)),
    )


def parse_matrix(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Parse a free-text ``row_id``, followed by ``values`` as in ``parse_vectors``."""
    parsed = _parse_fields(lines, row_id=_field(0), values=split_numbers(_field(1)))
    return _validate_values(parsed, width)


def parse_vectors(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Parse each line of ``;``-separated numbers into ``values``, of length ``width`` if given."""
    parsed = lines.select("*", with_pushdown_barrier(values=split_numbers(col("line"))))
    return _validate_values(parsed, width)


def read_measurements(
    spark: SparkSession, paths: Paths, policy: QuarantinePolicy = STRICT_POLICY
) -> DataFrame:
    return apply_quarantine_policy(
        parse_measurements(read_lines(spark, paths)), "measurements", policy
    )


def read_authors(
    spark: SparkSession, paths: Paths, policy: QuarantinePolicy = STRICT_POLICY
) -> DataFrame:
    return apply_quarantine_policy(
        parse_authors(read_lines(spark, paths)), "authors", policy
    )


def read_books(
    spark: SparkSession, paths: Paths, policy: QuarantinePolicy = STRICT_POLICY
) -> DataFrame:
    return apply_quarantine_policy(
        parse_books(read_lines(spark, paths)), "books", policy
    )


def read_matrix(
    spark: SparkSession,
    paths: Paths,
    width: int,
    policy: QuarantinePolicy = STRICT_POLICY,
) -> DataFrame:
    return apply_quarantine_policy(
        parse_matrix(read_lines(spark, paths), width), "matrix", policy
    )


def read_vector(
    spark: SparkSession, paths: Paths, width: int | None = None
) -> list[float]:
    """Return the first well-formed vector in file order, ignoring other lines such as comments."""
    vectors_df = parse_vectors(read_lines(spark, paths), width).where(~col("malformed"))
    first_row = vectors_df.orderBy("src_pos").select("values").first()
    if first_row is None:
        expected = "a vector" if width is None else f"a vector of width {width}"
        raise MalformedInputError(f"No line of {paths} is {expected}")
    return first_row["values"]
