"""Test the retail build on the small export against hand-calculated results."""

from __future__ import annotations

import csv
import gzip
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse import folders
from tallyhouse.operators.retail.star import synthesize_customers
from tallyhouse.schemas import RETAIL_LINES, RETAIL_TABLES
from tallyhouse.session import create_local_df
from tests.support import (
    rows,
)

LAMP_DESCRIPTION = '7" LAMP, RED'
# A synthetic record with too few fields.
MALFORMED_RECORD = "507,A1,MUG"


@pytest.fixture(scope="module")
def odd_export(spark):
    """Ten synthetic sales with missing strings, null dates and a duplicate, plus three rejects."""
    day1 = datetime(2011, 1, 1)
    day2 = datetime(2011, 1, 2)
    lines = [
        (0, "1", "A", None, 1, day1, 1, 1, "UK"),
        (1, "1", None, "NO CODE", 1, day1, 9, 1, "UK"),
        (2, "1", "B", "FIRST", 2, None, 5, 1, "France"),
        (3, "2", "", "", 3, day1, 2, 2, ""),
        (4, "2", "A", "MUG", 4, day1, 2, 2, "Spain"),
        (4, "2", "A", "MUG", 4, day1, 2, 2, "Spain"),
        (5, "3", "A", "NO CUSTOMER", 1, day1, 9, None, "UK"),
        (6, "3", "A", "AS DEAR", 5, None, 2, 3, "Italy"),
        (7, "4", "A", "RETURN", -1, day2, 9, 5, "UK"),
        (2**21, "4", "A", None, 6, day2, 3, 1, "UK"),
        (2**22, "4", "C", "PEN", 7, day2, 1, 3, "UK"),
        (2**41, "5", "B", "AS DEAR", 8, day1, 5, 4, "Peru"),
        (2**42, "5", "C", "GOLD PEN", 9, day2, 4, 4, "UK"),
    ]
    typed_lines = [(*line[:6], Decimal(line[6]), *line[7:]) for line in lines]
    return create_local_df(spark, typed_lines, RETAIL_LINES.schema)


def test_contact_details_are_uniform_independent_and_deterministic(spark):
    def generate_customers(count, seed):
        customers_df = spark.range(count).withColumn("country", lit("UK"))
        return synthesize_customers(customers_df, seed).toPandas()

    customers = generate_customers(20_000, 42)
    numbers = customers[["phone_number", "postcode", "house_number"]].astype(int)
    lows = np.array([1111111111, 11111, 1])
    highs = np.array([9999999998, 99998, 999])
    scaled = ((numbers - lows) / (highs - lows)).to_numpy()
    assert scaled.min() == 0 and scaled.max() == 1
    assert (
        np.abs(np.sort(scaled, axis=0).T - np.linspace(0, 1, len(scaled))).max() < 0.02
    )
    assert np.abs(np.corrcoef(scaled.T) - np.eye(3)).max() < 0.03
    assert (customers.has_loyalty_card == (numbers.house_number % 2 == 1)).all()
    assert generate_customers(50, 42).equals(customers.head(50))
    assert not generate_customers(50, 43).equals(customers.head(50))


def test_compact_materialization_preserves_rows_and_reduces_size(spark):
    def get_size_bytes(df):
        return sum(folders.Folder(spark, file).size() for file in df.inputFiles())

    ids_df = spark.range(50_000, numPartitions=1)
    plain_df, compact_df = (
        folders.materialize(ids_df, "ids", compact) for compact in (False, True)
    )
    assert (
        rows(compact_df) == rows(plain_df)
        and get_size_bytes(compact_df) < get_size_bytes(plain_df) / 10
    )
