"""Casts between a table's declared schema and its input or output column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.parsing import parse_exported_integer


def _checked_cast(field: StructField, source_type: DataType) -> Column:
    value = col(field.name)
    if source_type == field.dataType:
        return value
    if isinstance(source_type, StringType) and isinstance(field.dataType, IntegralType):
        converted = parse_exported_integer(value, field.dataType)
    else:
        converted = value.try_cast(field.dataType)
    message = concat(
        lit(
            f"Column {field.name} is declared {field.dataType.simpleString()} but holds "
        ),
        value.cast("string"),
    )
    checked = when(value.isNotNull(), coalesce(converted, raise_error(message)))
    return checked.alias(field.name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. A value that cannot be cast fails the query."""
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df.select(
        [_checked_cast(field, source_types[field.name]) for field in schema]
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Convert decimal columns to doubles for presentation, after all arithmetic is done."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
