"""A small synthetic dataset made up mostly of edge cases and deliberately malformed rows."""

from __future__ import annotations

import math
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas
from tallyhouse.session import to_record_batch

PRODUCT_CODES = ["A1", "a1", "A1 ", "", "NA", "007", "é", "😀", "\uffee", 'q"', "it's"]
DESCRIPTIONS = [
    None,
    "",
    "NA",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "carriage\r\nreturn\r",
    "ends in \\",
    "#hash",
    "ÑANDÚ " * 8000,
]
TIMESTAMPS = [
    None,
    datetime(2011, 11, 7, 23, 59, 59, 999999),
    datetime(2011, 11, 8),
    datetime(2012, 3, 11, 2, 30),
    datetime(2012, 11, 8),
    datetime(2012, 11, 8, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 30, 500000),
]
CUSTOMER_IDS = [14607, 14607, 14607, 1, 2, -5, 0, 2**40]
COUNTRIES = ["UK", "UK", "uk", "", "Côte, la", "null"]
PRICES = [Decimal(text) for text in ("0.001", "1.5", "1.5", "2", "99999.999")]
VALID_INTEGERS = ["7", "7", "007", "+7", "-3", "12", "2147483647"]
INVALID_INTEGERS = ["", " 7", "7.0", "x", "٧", "2147483648", "9223372036854775808"]
VALID_NUMBERS = ["0", "0", "0.0", "-0.0", "0e5", ".5", "5.", "-1.25", "2.5E-1", "+3"]
INVALID_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "0,8",
    " 1",
    "1d",
    "0x1p3",
    "1e",
    ".",
]
TEXTS = [
    "The cat, the Hat",
    "to  be,\for not TO be",
    " , 1,000 the. t,o ,,",
    'no\u00a0break "quoted" ÉCOLE école e\u0301cole',
    "line\u2028separator vertical\x0btab",
    " ",
]


def write_table(data_dir: Path, table: schemas.Table, rows: list[tuple]) -> None:
    batch = to_record_batch(rows, to_arrow_schema(table.schema))
    pq.write_table(pa.Table.from_batches([batch]), data_dir / f"{table.name}.parquet")
