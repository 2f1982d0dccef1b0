"""Input tables and configuration shared by the predefined queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.operators.skew import repartition_small_input

MINIMUM_QUALITY = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

_NUM_FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, repartitioning small inputs to use all cores."""
    return repartition_small_input(
        spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
    )


def is_held_out() -> Column:
    """Return a predicate matching the 20% of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(
        ~is_held_out()
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    return os.path.join(tokenizer_dir, TOKENIZER)
