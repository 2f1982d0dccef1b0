"""Tests for schema conformance and the shared scratch directory."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql.types import StructType

from tallyhouse import folders
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.schemas import INVOICE, PRODUCT
from tests.support import (
    rows,
)


def test_conform_to_schema_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="Missing columns: other"):
        conform_to_schema(spark.range(1), StructType.fromDDL("id int, other int"))


def test_scratch_paths_are_unique_and_under_scratch_root(spark):
    path = folders.new_scratch_path(spark, "test")
    assert path.startswith(folders.get_scratch_root(spark) + "/")
    assert path != folders.new_scratch_path(spark, "test")


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_scratch_root(spark)
