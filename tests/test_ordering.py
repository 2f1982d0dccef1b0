"""Tests for row indexing and percentage subsets against sorting in Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from tallyhouse.operators.ordering import take_percent, take_percents, add_row_index
from tallyhouse.session import create_local_df
from tests.support import rows

# Positions on both sides of block and region boundaries, including some beyond double precision.
BOUNDARY_POSITIONS = sorted(
    boundary + offset
    for boundary in (-(2**45), 0, 2**20, 2**40, 2**62)
    for offset in range(-10, 10)
)


@pytest.fixture(scope="module")
def positioned(spark):
    shuffled = random.Random(1).sample(BOUNDARY_POSITIONS, len(BOUNDARY_POSITIONS))
    return create_local_df(spark, zip(shuffled), "src_pos bigint")


def test_row_index_is_zero_based_and_ordered_by_position(positioned, either_join):
    assert rows(add_row_index(positioned, "rank")) == list(
        zip(BOUNDARY_POSITIONS, range(len(BOUNDARY_POSITIONS)))
    )


def test_percent_subsets_are_nested_and_sized_in_double_arithmetic(positioned):
    # In double precision, 100 * (29 / 100) is just below 29, so it truncates to 28.
    expected_sizes = {0: 0, 0.5: 0, 1: 1, 29: 28, 50: 50, 91: 91, 100: 100}
    for percent, subset_df in take_percents(positioned, list(expected_sizes)).items():
        assert rows(subset_df) == list(
            zip(BOUNDARY_POSITIONS[: expected_sizes[percent]])
        )


@pytest.mark.parametrize("percent", [-1, 101, math.nan])
def test_take_percent_rejects_invalid_percentage(positioned, percent):
    with pytest.raises(ValueError, match="between 0 and 100"):
        take_percent(positioned, percent)
