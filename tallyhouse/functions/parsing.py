"""Strict parsers for text fields. Each returns null unless the text matches its format exactly.

Spark's casts alone are too lenient: they trim whitespace and accept ``NaN`` or ``1.5d``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    inline,
    lit,
    rtrim,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tallyhouse.schemas import LONG, TIMESTAMP_NTZ

INTEGER = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """Return whether an array is non-empty and all its elements are non-null and finite."""
    # With no match, array_contains returns null instead of false only if the array contains a null.
    has_no_nulls = array_contains(values, math.inf).isNotNull()
    is_bounded = is_finite(array_min(values)) & is_finite(array_max(values))
    return coalesce(has_no_nulls & is_bounded, lit(False))


def parse_integer(text: Column, data_type: DataType = LONG) -> Column:
    """Parse an optionally signed ASCII integer that fits in ``data_type``."""
    return when(matches(text, INTEGER), text.try_cast(data_type))


def parse_exported_integer(text: Column, data_type: DataType = LONG) -> Column:
    """Parse an integer, allowing the ``.0`` added by tools that store nullable IDs as floats."""
    integer_part = substring_index(text, ".", 1)
    return when(matches(text, INTEGER + r"(?:\.0)?"), integer_part.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    value = text.try_cast("double")
    return when(matches(text, NUMBER_PATTERN) & is_finite(value), value)


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal that fits in ``data_type`` after rounding half up to the type's scale."""
    value = parse_number(text)
    # Handle zero separately: the decimal cast rejects a zero with a large exponent, such as 0e50.
    return when(value == 0, lit(0).cast(data_type)).when(
        value != 0, text.try_cast(data_type)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp without a time zone."""
    return when(matches(text, TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def split_numbers(text: Column) -> Column:
    """Parse ``;``-delimited numbers, ignoring trailing delimiters. Validate with ``all_finite``.

    For the allowed characters, the double cast accepts exactly ``NUMBER_PATTERN``, so a single
    scan of the line replaces a regex match per element.
    """
    trimmed = when(text.endswith(";"), rtrim(text, lit(";"))).otherwise(text)
    elements = split(trimmed, ";")
    return when(
        matches(text, "[0123456789.;eE+-]++"), elements.try_cast("array<double>")
    )


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named expressions in a generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the projected expressions, which would
    parse each line multiple times. It does not push filters through a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
