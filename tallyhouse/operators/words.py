"""Exact and approximate word counts, excluding stop words."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit

from tallyhouse.functions.text import STOP_WORDS, lower_case_tokens, remove_commas
from tallyhouse.operators.skew import sketch_merge_salt


def drop_stop_words(
    words_df: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    return words_df.where(~col("word").isin(list(stop_words)))


def explode_words(
    text_df: DataFrame, column: str = "line", stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Tokenize ``column`` into one row per ``word`` occurrence. Null text produces no rows."""
    tokens_df = text_df.select(explode(lower_case_tokens(col(column))).alias("token"))
    return drop_stop_words(
        tokens_df.select(remove_commas(col("token")).alias("word")), stop_words
    )


def word_count(
    text_df: DataFrame, column: str = "line", stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Count the ``occurrences`` of each ``word``. Supports batch and streaming DataFrames."""
    words_df = explode_words(text_df, column, stop_words)
    return words_df.groupBy("word").agg(count("*").alias("occurrences"))


def find_frequent_words(
    text_df: DataFrame,
    column: str = "line",
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Find words that make up at least ``min_share`` of all words, in one pass with fixed memory.

    ``estimated_count`` never underestimates, and overestimates by at most
    ``max_error * total_words``. No frequent word is missed, and none with a share below
    ``min_share - max_error`` is reported. Each task builds a frequent-items sketch; the sketches
    are merged in two stages so that no single task receives them all.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError(
            f"Expected 0 < error < share <= 1, not error={max_error} and share={min_share}"
        )
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
    k = math.ceil(1 / (min_share - max_error))
    num_counters = max(math.ceil(3.5 / max_error), k)

    sketches_df = (
        explode_words(text_df, column)
        .groupBy(sketch_merge_salt(text_df.sparkSession))
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Unlike a global aggregate, grouping by a constant yields no row (or sketch) for empty input.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {k})"))
    estimates_df = merged_df.select(
        top_words.alias("word", "estimated_count"), "total_words"
    )
    return estimates_df.where(col("estimated_count") / col("total_words") >= min_share)
