"""Tests for field and record parsers. The malformed lines are synthetic."""

from __future__ import annotations

import itertools
import math
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import parsing
from tallyhouse.schemas import INT, PRICE
from tallyhouse.session import create_local_df
from tallyhouse.sources import records
from tallyhouse.sources.quarantine import filter_well_formed
from tests.support import column, create_lines_df, get_query_plan, rows


def parse(spark, parser, texts):
    return column(
        create_lines_df(spark, list(texts)).select(parser(col("line")).alias("v")), "v"
    )


@pytest.mark.parametrize(
    ("parser", "accepted", "refused"),
    [
        (
            parsing.parse_integer,
            {"7": 7, "007": 7, "+7": 7, "-0": 0, "-9223372036854775808": -(2**63)},
            ["", " 7", "7 ", "7.0", "1e1", "+", "٧", "7\u2028", "9223372036854775808"],
        ),
        (
            lambda text: parsing.parse_integer(text, INT),
            {"2147483647": 2**31 - 1, "0" * 30 + "1": 1},
            ["2147483648"],
        ),
        (
            parsing.parse_exported_integer,
            {"14607.0": 14607, "14607": 14607, "9007199254740993.0": 2**53 + 1},
            ["1.5", "1.00", "1.", ".0", "guest"],
        ),
        (
            parsing.parse_number,
            {".5": 0.5, "5.": 5.0, "5.0E-1": 0.5, "+1e2": 100.0, "1e-999": 0.0},
            ["", ".", " 1", "NaN", "Infinity", "1e999", "0,8", "1.5d", "0x1p3", "1e"],
        ),
        (
            lambda text: parsing.parse_decimal(text, PRICE),
            {
                "1.0005": Decimal("1.001"),
                "-1.0005": Decimal("-1.001"),
                "1.00049999999999999999": Decimal(1),
                "5.0E-1": Decimal("0.5"),
                "0e50": Decimal(0),
            },
            ["1e11", "99999999999.9995", "3,20"],
        ),
        (
            parsing.parse_timestamp,
            {"2012-02-29 23:59:59": datetime(2012, 2, 29, 23, 59, 59)},
            [
                "2011-02-29 00:00:00",
                "2011-1-1 00:00:00",
                "2011-01-01 24:00:00",
                "2011-01-01",
            ],
        ),
    ],
    ids=[
        "integer",
        "32-bit integer",
        "exported integer",
        "number",
        "decimal",
        "timestamp",
    ],
)
def test_field_parsers_parse_valid_input_and_return_null_otherwise(
    spark, parser, accepted, refused
):
    expected = {**accepted, **dict.fromkeys(refused)}
    assert dict(zip(expected, parse(spark, parser, expected))) == expected


def test_number_lists_accept_same_format_as_single_numbers(spark):
    lengths = range(1, 6)
    texts = [
        "".join(chars)
        for n in lengths
        for chars in itertools.product("1.e+-", repeat=n)
    ]
    number_pattern = re.compile(r"[+-]?(1+\.?1*|\.1+)(e[+-]?1+)?")
    accepted = parse(
        spark, lambda text: parsing.all_finite(parsing.split_numbers(text)), texts
    )
    assert accepted == [bool(number_pattern.fullmatch(text)) for text in texts]


def test_all_finite(spark):
    arrays = [
        [1.0, -0.0],
        [],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf, 0.0],
    ]
    df = create_local_df(spark, zip(arrays), "values array<double>")
    result_df = df.select(parsing.all_finite(col("values")).alias("finite"))
    assert column(result_df, "finite") == [True] + [False] * 6


def test_measurements_ignore_extra_fields_and_reject_missing_or_non_integer_fields(
    spark,
):
    lines = ["1991\t01\t-4\t0.5\textra\tmore", "1991\t1\t10.5\t0.5", "1991\t1\t3", ""]
    parsed_df = records.parse_measurements(create_lines_df(spark, lines))
    assert column(parsed_df, "malformed") == [False, True, True, True]
    assert rows(filter_well_formed(parsed_df)) == [(0, 1991, 1, -4, 0.5)]


def test_book_and_author_parsers_preserve_raw_text(spark):
    lines_df = create_lines_df(
        spark, ['007\t\t "Beta" ', "1\t1999\t", "x\t1999\tAlpha", "1"]
    )
    assert rows(filter_well_formed(records.parse_books(lines_df))) == [
        (0, 7, "", ' "Beta" ')
    ]
    assert rows(filter_well_formed(records.parse_authors(lines_df))) == [(1, 1, "1999")]


def test_matrix_rows_require_exact_width(spark):
    lines = [
        " r\t1;2;;\textra",
        "\t1;2",
        "r\t1;2;3",
        "r\t1;;2",
        "r\t;1;2",
        "1;2",
        "r\t",
    ]
    parsed_df = records.parse_matrix(create_lines_df(spark, lines), 2)
    assert rows(filter_well_formed(parsed_df)) == [
        (0, " r", [1.0, 2.0]),
        (1, "", [1.0, 2.0]),
    ]


def test_filtering_on_parsed_fields_does_not_reparse(spark, data_dir):
    lines_df = spark.read.parquet(f"{data_dir}/measurement_lines.parquet")
    filtered_df = filter_well_formed(records.parse_measurements(lines_df)).where(
        "quality > 0.5"
    )
    assert get_query_plan(filtered_df).count("split(") == 1
