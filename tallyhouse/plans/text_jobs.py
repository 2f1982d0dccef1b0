"""Jobs over text inputs: words, temperature readings, books and matrices.

The four file-to-file jobs write TSV to an output directory that must not already exist, and return
the rows written. Malformed lines are written to ``quarantine``, which defaults to
``<output>_quarantine``. In ``strict`` mode, malformed lines fail the job before it writes output.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.folders import materialize
from tallyhouse.functions.text import STOP_WORDS
from tallyhouse.operators.books import latest_author_names, nest_books, with_author
from tallyhouse.operators.linalg.matrix import multiply_matrix_vector
from tallyhouse.operators.measurements import (
    MONTH_KEYS,
    repartition_by_month,
    average_by_month,
    filter_by_quality,
    has_quality,
)
from tallyhouse.operators.words import word_count
from tallyhouse.schemas import (
    AUTHOR_LINES,
    BOOK_LINES,
    MATRIX_LINES,
    MEASUREMENT_LINES,
    VECTOR_LINES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import records
from tallyhouse.sources.quarantine import (
    QuarantinePolicy,
    apply_quarantine_policy,
    malformed,
    malformed_origin_columns,
    filter_well_formed,
)
from tallyhouse.sources.text import Paths, read_lines, read_text, write_tsv
from tallyhouse.sources.versions import publish_version


def count_words(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Count the words in text files. Each output file is sorted by word."""
    counts = materialize(
        word_count(read_text(spark, inputs), stop_words=stop_words), "counts"
    )
    write_tsv(counts, output, sort_by=["word"])
    return counts


def average_temperatures(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    minimum_quality: float,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Average readings that meet ``minimum_quality`` by month. Each file is sorted by month."""
    parsed = records.parse_measurements(read_lines(spark, inputs))
    filtered = parsed.where(col("malformed") | has_quality(minimum_quality))
    results = materialize(
        average_by_month(filtered, *malformed_origin_columns(parsed)), "months"
    )
    valid_rows = apply_quarantine_policy(
        results, "measurements", QuarantinePolicy.beside(output, quarantine, strict)
    )
    averages = valid_rows.select(*MONTH_KEYS, "average_temperature")
    write_tsv(averages, output, sort_by=MONTH_KEYS)
    return averages


def join_books(
    spark: SparkSession,
    authors: Paths,
    books: Paths,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Left join books to author names. Unmatched authors are written as ``null``."""
    policy = QuarantinePolicy.beside(output, quarantine, strict)
    parsed_authors = records.parse_authors(read_lines(spark, authors))
    author_names = materialize(
        latest_author_names(parsed_authors, *malformed_origin_columns(parsed_authors)),
        "authors",
    )
    parsed_books = records.parse_books(read_lines(spark, books))
    valid_authors = filter_well_formed(author_names).select("author_id", "author")
    results = materialize(
        with_author(
            parsed_books, valid_authors, *malformed_origin_columns(parsed_books)
        ),
        "books",
    )
    quarantine_tasks = [
        partial(apply_quarantine_policy, results, "books", policy),
        partial(apply_quarantine_policy, author_names, "authors", policy),
    ]
    joined = run_concurrently(spark, quarantine_tasks)[0].select(
        "author", "title", "year"
    )
    write_tsv(joined, output)
    return joined


def multiply_matrix(
    spark: SparkSession,
    matrix: Paths,
    vector: Paths,
    output: str,
    width: int | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Multiply a matrix by the first vector in a file. Rows of a different width are malformed.

    If ``width`` is omitted, it is inferred from the first numeric line of the vector file.
    """
    weights = records.read_vector(spark, vector, width)
    parsed = records.parse_matrix(read_lines(spark, matrix), len(weights))
    results = materialize(
        multiply_matrix_vector(parsed, weights, *malformed_origin_columns(parsed)),
        "product",
    )
    valid_rows = apply_quarantine_policy(
        results, "matrix", QuarantinePolicy.beside(output, quarantine, strict)
    )
    product = valid_rows.select("row_id", "value")
    write_tsv(product, output)
    return product


def store_readings(
    readings: DataFrame,
    output: str,
    minimum_quality: float,
    readings_per_file: int | None = None,
) -> DataFrame:
    """Write readings that meet ``minimum_quality`` to Parquet, sorted by month within each file.

    Each month goes to a single file, unless ``readings_per_file`` is set and the month exceeds it.
    """
    filtered = filter_by_quality(readings, minimum_quality)
    return publish_version(repartition_by_month(filtered, readings_per_file), output)


def write_book_lists(
    books: DataFrame, output: str, in_segments: bool = False
) -> DataFrame:
    """Write books grouped by author as a nested Parquet table. See ``nest_books`` for the layout."""
    return publish_version(nest_books(books, in_segments), output)


def validate_inputs(
    inputs: Mapping[str, DataFrame], output: str, width: int | None = None
) -> DataFrame:
    """Write the malformed lines that would fail a strict run, tagged with their table name.

    ``inputs`` maps any of the five line table names to its lines, and ``width`` is the matrix
    width. Returns ``line_count``, ``malformed_count`` and ``first_malformed_pos`` per table.
    """
    if not inputs:
        raise ValueError("There is no input to validate")
    parsers = {
        MEASUREMENT_LINES.name: records.parse_measurements,
        AUTHOR_LINES.name: records.parse_authors,
        BOOK_LINES.name: records.parse_books,
        MATRIX_LINES.name: partial(records.parse_matrix, width=width),
        VECTOR_LINES.name: partial(records.parse_vectors, width=width),
    }

    def union_with_table_name(dfs: Mapping[str, DataFrame]) -> DataFrame:
        tagged_dfs = (
            df.select(lit(name).alias("table_name"), "*") for name, df in dfs.items()
        )
        return reduce(DataFrame.unionByName, tagged_dfs)

    malformed_rows = union_with_table_name(
        {name: malformed(parsers[name](lines)) for name, lines in inputs.items()}
    )
    malformed_stats = (
        publish_version(malformed_rows.hint("rebalance"), output)
        .groupBy("table_name")
        .agg(
            count("*").alias("malformed_count"),
            F.min("src_pos").alias("first_malformed_pos"),
        )
    )
    line_count = count("*").alias("line_count")
    table_counts = union_with_table_name(
        {name: lines.agg(line_count) for name, lines in inputs.items()}
    )
    return table_counts.join(malformed_stats, "table_name", "left").fillna(
        0, "malformed_count"
    )
