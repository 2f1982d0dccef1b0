"""Text processing jobs: word counts, temperature readings, books and input validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import books
from tallyhouse.operators.measurements import (
    compute_monthly_average,
    fit_temperature_trend,
)
from tallyhouse.operators.words import find_frequent_words
from tallyhouse.plans import text_jobs
from tallyhouse.queries.inputs import (
    MATRIX_WIDTH,
    MINIMUM_QUALITY,
    write_text_files,
    new_output_path,
    read_for_parsing,
    read_readings,
)
from tallyhouse.queries.matrices import SQL_MATRIX, SQL_VECTORS
from tallyhouse.queries.shared_sql import sql_integer, sql_is_number, sql_tokenize
from tallyhouse.schemas import (
    AUTHOR_LINES,
    BOOK_LINES,
    DOCUMENTS,
    MATRIX_LINES,
    MEASUREMENT_LINES,
    VECTOR_LINES,
)
from tallyhouse.sources.quarantine import filter_well_formed
from tallyhouse.sources.records import parse_books
from tallyhouse.sources.tables import read_table


def _sql_split_fields(table: str) -> str:
    return f"(SELECT src_pos, string_split(line, chr(9)) AS f FROM {table})"


SQL_READINGS = f"""(
    SELECT * FROM (
        SELECT src_pos, {sql_integer("f[1]", "INTEGER")} AS year,
               {sql_integer("f[2]", "INTEGER")} AS month,
               {sql_integer("f[3]", "INTEGER")} AS temperature,
               if({sql_is_number("f[4]")}, try_cast(f[4] AS DOUBLE), NULL) AS quality
        FROM {_sql_split_fields("measurement_lines")}
    ) WHERE COLUMNS(*) IS NOT NULL
)"""

SQL_AUTHORS = f"""(
    SELECT src_pos, {sql_integer("f[1]")} AS author_id, f[2] AS name
    FROM {_sql_split_fields("author_lines")} WHERE author_id IS NOT NULL AND name <> ''
)"""

SQL_BOOKS = f"""(
    SELECT src_pos, {sql_integer("f[1]")} AS author_id, f[2] AS year, f[3] AS title
    FROM {_sql_split_fields("book_lines")} WHERE author_id IS NOT NULL AND title <> ''
)"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all documents, reading and writing text files."""
    documents = read_for_parsing(spark, data_dir, DOCUMENTS)
    files = write_text_files(documents.withColumnRenamed("text", "line"))
    return text_jobs.count_words(spark, files, new_output_path(spark))


WORD_COUNT_JOB_SQL = f"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest({sql_tokenize("text")}) AS word FROM documents) GROUP BY word
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words making up at least 0.1% of the corpus, with bounded-error approximate counts."""
    return find_frequent_words(read_for_parsing(spark, data_dir, DOCUMENTS), "text")


def monthly_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the readings that pass the quality filter by month, using text input and output."""
    files = write_text_files(read_for_parsing(spark, data_dir, MEASUREMENT_LINES))
    return text_jobs.average_temperatures(
        spark, files, new_output_path(spark), MINIMUM_QUALITY
    )


SQL_MONTHLY_TEMPERATURES = f"""(
    SELECT year, month, count(*) AS readings, avg(temperature) AS average_temperature
    FROM {SQL_READINGS} WHERE quality >= {MINIMUM_QUALITY} GROUP BY year, month
)"""

MONTHLY_TEMPERATURE_JOB_SQL = (
    f"SELECT * EXCLUDE (readings) FROM {SQL_MONTHLY_TEMPERATURES}"
)


def measurement_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the readings that pass the quality filter, with each month in one file."""
    readings = read_readings(spark, data_dir)
    return text_jobs.store_readings(readings, new_output_path(spark), MINIMUM_QUALITY)


MEASUREMENT_QUALITY_FILTER_SQL = (
    f"SELECT * FROM {SQL_READINGS} WHERE quality >= {MINIMUM_QUALITY}"
)


def temperature_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature trend per calendar month: slope per year and intercept at the year 2000."""
    return fit_temperature_trend(
        compute_monthly_average(read_readings(spark, data_dir), MINIMUM_QUALITY)
    )


TEMPERATURE_TREND_BY_MONTH_SQL = f"""
    SELECT month, count(*) AS years,
           if(years > 1, regr_intercept(average_temperature, year - 2000.0), NULL) AS intercept,
           if(years > 1, regr_slope(average_temperature, year - 2000.0), NULL) AS slope
    FROM {SQL_MONTHLY_TEMPERATURES} GROUP BY month
"""


def book_author_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join books to author names, reading and writing text files."""
    author_files = write_text_files(
        read_table(spark, data_dir, AUTHOR_LINES), keep_order=True
    )
    book_files = write_text_files(read_table(spark, data_dir, BOOK_LINES))
    return text_jobs.join_books(spark, author_files, book_files, new_output_path(spark))


BOOK_AUTHOR_JOIN_JOB_SQL = f"""
    SELECT author, title, year FROM {SQL_BOOKS}
    LEFT JOIN (SELECT author_id, arg_max(name, src_pos) AS author FROM {SQL_AUTHORS} GROUP BY ALL)
    USING (author_id)
"""


def _build_book_lists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = filter_well_formed(parse_books(read_table(spark, data_dir, BOOK_LINES)))
    return text_jobs.write_book_lists(parsed_df, new_output_path(spark))


def nest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a nested table with one array of books per author, in file order."""
    return _build_book_lists_table(spark, data_dir)


_SQL_DATED_BOOKS = f"""(
    SELECT * FROM (SELECT * REPLACE ({sql_integer("year", "INTEGER")} AS year) FROM {SQL_BOOKS})
    WHERE year IS NOT NULL
)"""

NEST_BOOKS_SQL = f"""
    SELECT author_id, list(struct_pack(title, year) ORDER BY src_pos) AS books
    FROM {_SQL_DATED_BOOKS} GROUP BY author_id
"""


def unnest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored book arrays into one row per book, with its array position."""
    return books.unnest_books(_build_book_lists_table(spark, data_dir))


UNNEST_BOOKS_SQL = f"""
    SELECT author_id,
           (row_number() OVER (PARTITION BY author_id ORDER BY src_pos) - 1)::INTEGER AS position,
           title, year
    FROM {_SQL_DATED_BOOKS}
"""


def text_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the malformed line count and first malformed position for each of the five inputs."""
    tables = (MEASUREMENT_LINES, AUTHOR_LINES, BOOK_LINES, MATRIX_LINES, VECTOR_LINES)
    inputs = {table.name: read_table(spark, data_dir, table) for table in tables}
    return text_jobs.validate_inputs(inputs, new_output_path(spark), MATRIX_WIDTH)


TEXT_INPUT_VALIDATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS line_count,
           count(*) FILTER (sound.src_pos IS NULL) AS malformed_count,
           min(lines.src_pos) FILTER (sound.src_pos IS NULL) AS first_malformed_pos
    FROM {table} lines LEFT JOIN {valid_records_sql} sound ON sound.src_pos = lines.src_pos
    """
    for table, valid_records_sql in {
        "measurement_lines": SQL_READINGS,
        "author_lines": SQL_AUTHORS,
        "book_lines": SQL_BOOKS,
        "matrix_lines": SQL_MATRIX,
        "vector_lines": SQL_VECTORS,
    }.items()
)
