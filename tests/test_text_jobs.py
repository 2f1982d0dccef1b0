"""Test the file-to-file jobs on small synthetic inputs with deliberately malformed lines."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, size, when

from tallyhouse.functions.text import split_words
from tallyhouse.operators.books import nest_books, unnest_books
from tallyhouse.operators.measurements import repartition_by_month
from tallyhouse.operators.words import word_count
from tallyhouse.plans import text_jobs
from tallyhouse.queries.inputs import write_text_files
from tallyhouse.session import create_local_df
from tallyhouse.sources.quarantine import MalformedInputError, QuarantinePolicy
from tallyhouse.sources.records import read_matrix
from tallyhouse.sources.versions import read_latest_version
from tests.support import (
    column,
    largest_partition_share,
    create_lines_df,
    rows,
    collect_rows,
    count_shuffles,
    write_file,
    read_output_lines,
)

TEXT = ["The cat, the Hat", "to  be,\tor not TO be", " , 1,000 the. t,o"]
READINGS = [
    "1990\t8\t10\t0.25",
    "1990\t08\t11\t0.9",
    "1990\t8\t11\t1.0",
    "1990\t9\t30\t0.24",
    "1990\t10\t-3\t0.5",
    "1990\t10\t-4\t0.5\textra",
    "1990\t10\t10.5\t0.5",
]
MATRIX = [
    "r0\t1;2;3;4",
    "r1\t0;0;5;1",
    "r2\t0;-0.0;0;0",
    "r0\t-1;0.5;2;0;",
    "narrow\t1;2;3",
]


def read_sorted_lines(output_dir):
    return sorted(sum(read_output_lines(output_dir), []))


def test_word_count_writes_sorted_counts(spark, tmp_path, output):
    text_jobs.count_words(spark, write_file(tmp_path / "text", TEXT), output)
    expected = [
        "\t1",
        "1000\t1",
        "be\t2",
        "cat\t1",
        "hat\t1",
        "not\t1",
        "or\t1",
        "the.\t1",
    ]
    assert read_output_lines(output) == [expected]


def test_word_count_accepts_custom_stop_words(spark):
    lines_df = create_lines_df(spark, TEXT[:1])
    assert rows(word_count(lines_df, stop_words=["cat"])) == [("hat", 1), ("the", 2)]
    assert rows(word_count(lines_df, stop_words=[])) == [
        ("cat", 1),
        ("hat", 1),
        ("the", 2),
    ]


def test_spark_and_python_tokenization_match_on_unicode_text(spark):
    texts = [
        "ΟΔΟΣ Σ ΟΣ,Α İSTANBUL STRAẞE I",
        "a\u00a0b c\x0bd e\u2028f\fg\r,, É E\u0301",
        "ǅ 𐐀",
    ]
    expected = Counter(word for text in texts for word in split_words(text))
    assert dict(rows(word_count(create_lines_df(spark, texts)))) == expected


def test_job_does_not_overwrite_existing_output(spark, tmp_path):
    input_path = write_file(tmp_path / "text", TEXT)
    with pytest.raises(AnalysisException, match="already exists"):
        text_jobs.count_words(spark, input_path, str(tmp_path))
    assert Path(input_path).exists()


def test_monthly_averages_use_inclusive_threshold_and_quarantine_malformed_lines(
    spark, tmp_path, output
):
    text_jobs.average_temperatures(
        spark, write_file(tmp_path / "in", READINGS), output, 0.25
    )
    assert read_output_lines(output) == [[f"1990\t8\t{32 / 3}", "1990\t10\t-3.5"]]
    assert rows(read_latest_version(spark, f"{output}_quarantine/measurements")) == [
        (6, f"file:{tmp_path}/in", READINGS[6])
    ]


def test_strict_mode_fails_until_malformed_input_is_fixed(spark, tmp_path, output):
    path = write_file(tmp_path / "in", READINGS)
    with pytest.raises(MalformedInputError, match="10.5"):
        text_jobs.average_temperatures(spark, path, output, 0.25, strict=True)
    assert not Path(output).exists()

    write_file(tmp_path / "in", READINGS[:-1])
    assert (
        text_jobs.average_temperatures(spark, path, output, 0.25, strict=True).count()
        == 2
    )


def test_join_books_uses_last_author_name_or_null(spark, tmp_path, output, either_join):
    authors_path = write_file(
        tmp_path / "a", ["1\tAda", "2\tOld Name", "02\tBo", "3\tNo Books", "2\t"]
    )
    book_lines = ["1\t1999\tAlpha", "1\t1999\tAlpha", '2\tn/a\t"Beta"', "9\t\tOrphan"]
    text_jobs.join_books(
        spark, authors_path, write_file(tmp_path / "b", book_lines), output
    )
    assert read_sorted_lines(output) == [
        *["Ada\tAlpha\t1999"] * 2,
        'Bo\t"Beta"\tn/a',
        "null\tOrphan\t",
    ]
    assert column(
        read_latest_version(spark, f"{output}_quarantine/authors"), "line"
    ) == ["2\t"]


@pytest.mark.parametrize(
    ("vector", "expected"),
    [
        ("1;2;0;4", ["r0\t0.0", "r0\t21.0", "r1\t4.0", "r2\t0.0"]),
        ("0;2;0;4;", ["r0\t1.0", "r0\t20.0", "r1\t4.0", "r2\t0.0"]),
    ],
)
def test_multiply_matrix_uses_first_valid_vector(
    spark, tmp_path, output, vector, expected
):
    vector_path = write_file(tmp_path / "v", ["weights", vector, "9;9;9;9"])
    text_jobs.multiply_matrix(
        spark, write_file(tmp_path / "m", MATRIX), vector_path, output
    )
    assert read_sorted_lines(output) == expected
    assert (
        column(read_latest_version(spark, f"{output}_quarantine/matrix"), "line")
        == MATRIX[-1:]
    )


def test_multiply_matrix_does_not_depend_on_ansi_mode(
    spark, configure, tmp_path, output
):
    configure("spark.sql.ansi.enabled", False)
    matrix_path = write_file(tmp_path / "m", MATRIX)
    vector_path = write_file(tmp_path / "v", ["1;2;0;4"])
    assert (
        text_jobs.multiply_matrix(spark, matrix_path, vector_path, output).count() == 4
    )


def test_readers_are_strict_by_default(spark, tmp_path):
    matrix_path = write_file(tmp_path / "m", MATRIX)
    with pytest.raises(MalformedInputError, match="narrow"):
        read_matrix(spark, matrix_path, 4)
    assert rows(read_matrix(spark, matrix_path, 3, QuarantinePolicy())) == [
        (4, "narrow", [1, 2, 3])
    ]


def test_multiply_matrix_requires_vector_of_declared_width(spark, tmp_path, output):
    matrix_path = write_file(tmp_path / "m", MATRIX)
    vector_path = write_file(tmp_path / "v", ["1;2;3"])
    with pytest.raises(MalformedInputError, match="width 4"):
        text_jobs.multiply_matrix(spark, matrix_path, vector_path, output, width=4)


def test_validation_stores_malformed_lines_with_source_table(spark, output):
    inputs = {
        "measurement_lines": create_lines_df(spark, READINGS),
        "matrix_lines": create_lines_df(spark, MATRIX),
        "author_lines": create_lines_df(spark, ["1\tAda"]),
    }
    assert rows(text_jobs.validate_inputs(inputs, output, width=4)) == [
        ("author_lines", 1, 0, None),
        ("matrix_lines", 5, 1, 4),
        ("measurement_lines", 7, 1, 6),
    ]
    assert rows(read_latest_version(spark, output)) == [
        ("matrix_lines", 4, MATRIX[4]),
        ("measurement_lines", 6, READINGS[6]),
    ]


@pytest.fixture
def readings(spark, configure):
    """6,000 readings, skewed so that half fall in one month."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_id = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(6000).select(
        col("id").alias("src_pos"),
        (998 + skewed_id % 5).alias("year"),
        (skewed_id % 13).alias("month"),
        lit(1.0).alias("quality"),
    )


def test_store_readings_writes_each_month_to_one_sorted_file(readings, output):
    text_jobs.store_readings(readings, output, 0.25)
    paths = Path(output).rglob("part-*.parquet")
    months_by_file = [
        collect_rows(pq.read_table(path, columns=["year", "month"])) for path in paths
    ]
    assert len(months_by_file) > 1 and all(
        months == sorted(months) for months in months_by_file
    )
    assert set(
        Counter(month for months in months_by_file for month in set(months)).values()
    ) == {1}


def test_repartition_by_month_shuffles_once_without_counting_rows(spark):
    huge_df = spark.range(10**15).select(
        col("id").alias("src_pos"),
        lit(1990).alias("year"),
        (col("id") % 2).alias("month"),
    )
    assert count_shuffles(repartition_by_month(huge_df)) == 1


def test_readings_per_file_splits_skewed_month_across_partitions(readings):
    repartitioned_df = repartition_by_month(readings, readings_per_file=100)
    assert largest_partition_share(repartitioned_df) < 1 / 3
    assert rows(repartitioned_df) == rows(readings)


@pytest.mark.parametrize("in_segments", [False, True])
def test_nest_books_preserves_file_order_with_and_without_segments(spark, in_segments):
    rng = random.Random(5)
    books = [
        (
            index * 100_000,
            rng.choice([7, 7, index % 20]),
            rng.choice(["1", "02", "n/a"]),
            "T",
        )
        for index in range(300)
    ]
    books_by_author = {}
    for _, author_id, year, title in books:
        if year != "n/a":
            books_by_author.setdefault(author_id, []).append(
                {"title": title, "year": int(year)}
            )
    rng.shuffle(books)
    schema = "src_pos long, author_id long, year string, title string"

    nested_df = nest_books(create_local_df(spark, books, schema), in_segments)

    if in_segments:
        assert max(map(len, column(nested_df, "books"))) <= 11
    else:
        assert dict(rows(nested_df)) == books_by_author
    assert rows(unnest_books(nested_df)) == sorted(
        (author_id, position, book["title"], book["year"])
        for author_id, author_books in books_by_author.items()
        for position, book in enumerate(author_books)
    )


def test_large_book_list_is_stored_as_single_row(spark, output):
    books_df = spark.range(150_000).select(
        (col("id") * 50).alias("src_pos"),
        lit(7).alias("author_id"),
        lit("1999").alias("year"),
        lit("T").alias("title"),
    )
    stored_df = text_jobs.write_book_lists(books_df, output)
    assert rows(stored_df.select("author_id", size("books"))) == [(7, 150_000)]


@pytest.mark.parametrize(
    "lines", [["\ufeffcat", "dog"], ["dog", "\ufeffcat"], ["\ufeffcat"]]
)
def test_word_count_preserves_leading_bom_on_any_line(spark, output, lines):
    input_path = write_text_files(create_lines_df(spark, lines).coalesce(1))
    assert dict(rows(text_jobs.count_words(spark, input_path, output))) == Counter(
        lines
    )


def test_multiply_matrix_preserves_leading_bom_in_row_id(spark, tmp_path, output):
    matrix_path = write_text_files(create_lines_df(spark, ["\ufeffr\t1;2"]))
    vector_path = write_file(tmp_path / "v", ["3;4"])
    assert rows(text_jobs.multiply_matrix(spark, matrix_path, vector_path, output)) == [
        ("\ufeffr", 11.0)
    ]
