"""Join books to their authors, and nest them into one ordered array per author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallyhouse.functions.parsing import parse_integer
from tallyhouse.operators.ordering import get_block_id, sum_preceding
from tallyhouse.operators.skew import materialize_dimension, lookup_join
from tallyhouse.schemas import INT


def latest_author_names(authors: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest name in file order for each ``author_id``, as ``author``."""
    latest_name = max_by("name", "src_pos").alias("author")
    return authors.groupBy("author_id", *extra_keys).agg(latest_name)


def with_author(
    books: DataFrame, author_names: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Left join books to ``latest_author_names`` output; select ``author``, ``title``, ``year``."""
    joined = lookup_join(books, author_names, "author_id", "src_pos", how="left")
    return joined.select("author", "title", "year", *extra_columns)


def join_books_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Return each book's ``author``, ``title`` and ``year``. Unmatched ids get a null author.

    Duplicate author ids resolve to the latest name in file order.
    """
    return with_author(books, materialize_dimension(latest_author_names(authors)))


def nest_books(books: DataFrame, segmented: bool = False) -> DataFrame:
    """Collect books with an integer year into a ``books`` array per ``author_id``, in file order.

    A row is limited to 2 GB. If an author exceeds that, set ``segmented`` to split every array into
    one row per file block, to be read in ascending ``segment`` order.
    """
    valid_books = books.withColumn("year", parse_integer(col("year"), INT)).where(
        isnotnull("year")
    )
    segment_keys = [get_block_id("src_pos").alias("segment")] if segmented else []
    entry = struct("src_pos", struct("title", "year").alias("book"))
    sorted_books = sort_array(collect_list(entry))["book"]
    return valid_books.groupBy("author_id", *segment_keys).agg(
        sorted_books.alias("books")
    )


def unnest_books(nested: DataFrame) -> DataFrame:
    """Explode ``nest_books`` output to one row per book, with a 0-based ``position`` per author."""
    with_offsets = nested.withColumn("start", lit(0))
    if "segment" in nested.columns:
        sizes = nested.select("author_id", "segment", size("books").alias("size"))
        start = sum_preceding(
            "size", Window.partitionBy("author_id").orderBy("segment")
        )
        with_offsets = nested.join(
            sizes.withColumn("start", start), ["author_id", "segment"]
        )
    books = with_offsets.select(
        "author_id", "start", posexplode("books").alias("index", "book")
    )
    position = (col("start") + col("index")).cast(INT)
    return books.select(
        "author_id", position.alias("position"), "book.title", "book.year"
    )
