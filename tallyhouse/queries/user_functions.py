"""Examples of running user-defined map and reduce functions."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import split_words
from tallyhouse.operators.mapreduce import Combiner, flat_map, map_reduce, reduce_groups
from tallyhouse.operators.values import GroupedValues
from tallyhouse.queries.inputs import read_for_parsing, read_readings
from tallyhouse.queries.shared_sql import sql_tokenize
from tallyhouse.queries.text import SQL_BOOKS, SQL_READINGS
from tallyhouse.schemas import BOOK_LINES, DOCUMENTS, RETAIL_LINES
from tallyhouse.sources.tables import read_table

_BOOK_LINE_PATTERN = re.compile(r"([+-]?)0*([0-9]{1,19})\t[^\t]*\t([^\t]+)")


def _parse_book_line(line: str) -> Iterator[tuple[int, list[str]]]:
    """Yield a book's author ID and title words, or nothing if the line is malformed."""
    match = _BOOK_LINE_PATTERN.match(line)
    if match and -(2**63) <= (author_id := int(match[1] + match[2])) < 2**63:
        yield author_id, split_words(match[3])


def map_title_words(src_pos: int, line: str) -> Iterator[tuple]:
    """Yield each word of a book's title with its position, or nothing if the line is malformed."""
    for _, words in _parse_book_line(line):
        for position, word in enumerate(words):
            yield src_pos, position, word


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize book titles using a mapper that emits zero or more rows per record."""
    lines = read_for_parsing(spark, data_dir, BOOK_LINES)
    return flat_map(lines, map_title_words, "src_pos bigint, position int, word string")


USER_FLAT_MAP_SQL = f"""
    SELECT src_pos, unnest(range(len(words)))::INTEGER AS position, unnest(words) AS word
    FROM (SELECT src_pos, {sql_tokenize("title")} AS words FROM {SQL_BOOKS})
"""


def reduce_temperature_modes(
    month: tuple[int, int], temperatures: GroupedValues
) -> Iterator[tuple]:
    """Yield every mode of a month's temperatures, or nothing if no value repeats."""
    counts = {temperature: count for temperature, count, _ in temperatures.runs()}
    max_count = max(counts.values())
    reading_count = sum(counts.values())
    for temperature, occurrences in counts.items():
        if occurrences == max_count > 1:
            yield *month, temperature, occurrences, reading_count


def user_reduce_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent temperatures using a non-associative reducer."""
    return reduce_groups(
        read_readings(spark, data_dir).select("year", "month", "temperature"),
        ["year", "month"],
        reduce_temperature_modes,
        "year int, month int, temperature int, occurrences bigint, readings bigint",
    )


USER_REDUCE_GROUPS_SQL = f"""
    SELECT year, month, temperature, count(*) AS occurrences,
           (sum(count(*)) OVER same_month)::BIGINT AS readings
    FROM {SQL_READINGS} GROUP BY year, month, temperature
    WINDOW same_month AS (PARTITION BY year, month)
    QUALIFY occurrences = max(count(*)) OVER same_month AND occurrences > 1
"""


def reduce_country_runs(customer_id: int, countries: GroupedValues) -> Iterator[tuple]:
    """Yield one row per run of a customer's consecutive lines with the same country."""
    for run_index, (country, line_count, first_src_pos) in enumerate(countries.runs()):
        yield customer_id, run_index, country, first_src_pos, line_count


def user_reduce_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's country changes using a reducer that depends on file order."""
    df = read_table(spark, data_dir, RETAIL_LINES).select(
        "customer_id", "country", "src_pos"
    )
    return reduce_groups(
        df.where("customer_id IS NOT NULL AND country IS NOT NULL"),
        ["customer_id"],
        reduce_country_runs,
        "customer_id long, run_index long, country string, first_src_pos long, line_count long",
        order_by="src_pos",
    )


USER_REDUCE_IN_ORDER_SQL = """
    SELECT customer_id, run_index, country, min(src_pos) AS first_src_pos, count(*) AS line_count
    FROM (
        SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_id ORDER BY src_pos) - 1
                  AS run_index
        FROM (
            SELECT *, country IS DISTINCT FROM
                      lag(country) OVER (PARTITION BY customer_id ORDER BY src_pos) AS moved
            FROM retail_lines WHERE customer_id IS NOT NULL AND country IS NOT NULL
        )
    ) GROUP BY ALL
"""


def map_postings(doc_id: int, text: str | None) -> list[tuple]:
    """Return a ``(word, doc_id)`` pair for every word in a document."""
    return [(word, doc_id) for word in split_words(text or "")]


def combine_postings(word: str, doc_ids: GroupedValues) -> Iterator[tuple]:
    """Yield a word's partial aggregate: occurrences, document count and minimum document ID."""
    distinct_doc_ids, counts, _ = zip(*doc_ids.runs())
    yield sum(counts), len(distinct_doc_ids), min(distinct_doc_ids)


def reduce_word_frequencies(word: str, parts: GroupedValues) -> Iterator[tuple]:
    """Merge a word's partial aggregates, which must cover disjoint sets of documents."""
    occurrences = 0
    document_count = 0
    first_doc_id = math.inf
    for partial_occurrences, partial_document_count, partial_first_doc_id in parts:
        occurrences += partial_occurrences
        document_count += partial_document_count
        first_doc_id = min(first_doc_id, partial_first_doc_id)
    yield word, occurrences, document_count, first_doc_id


def compute_document_frequencies(
    documents: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute word and document frequencies, combining map-side to avoid skew from common words."""
    aggregate_schema = "occurrences bigint, document_count bigint, first_doc_id bigint"
    return map_reduce(
        documents,
        map_postings,
        "word string, doc_id bigint",
        reduce_word_frequencies,
        f"word string, {aggregate_schema}",
        num_partitions,
        Combiner(combine_postings, aggregate_schema, map_side=True),
    )


def user_map_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and document frequencies using a mapper, combiner and reducer in one job."""
    return compute_document_frequencies(read_for_parsing(spark, data_dir, DOCUMENTS))


USER_MAP_REDUCE_SQL = f"""
    SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count,
           min(doc_id) AS first_doc_id
    FROM (SELECT doc_id, unnest({sql_tokenize("text")}) AS word FROM documents) GROUP BY word
"""


def map_title_word_counts(src_pos: int, line: str) -> Iterator[tuple]:
    """Yield a book's author ID and the word counts of its title."""
    for author_id, words in _parse_book_line(line):
        yield author_id, Counter(words)


def reduce_title_overlaps(author_id: int, titles: GroupedValues) -> Iterator[tuple]:
    """Compute word overlap statistics for an author's titles in two passes."""
    word_totals: Counter[str] = Counter()
    for title in titles:
        word_totals.update(title)
    max_overlap = isolated_count = 0
    for title in titles:
        overlap = sum(
            count * (word_totals[word] - count) for word, count in title.items()
        )
        max_overlap = max(max_overlap, overlap)
        isolated_count = isolated_count + (overlap == 0)
    yield author_id, len(titles), len(word_totals), max_overlap, isolated_count


def user_reduce_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title word overlap per author using a multi-pass reducer over map-typed values."""
    return map_reduce(
        read_for_parsing(spark, data_dir, BOOK_LINES),
        map_title_word_counts,
        "author_id bigint, words map<string, bigint>",
        reduce_title_overlaps,
        "author_id long, books long, distinct_words long, max_overlap long, isolated_books long",
    )


USER_REDUCE_COLLECTION_SQL = f"""
    WITH counted AS (
        SELECT src_pos, author_id, word, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY author_id, word) AS total
        FROM (SELECT *, unnest({sql_tokenize("title")}) AS word FROM {SQL_BOOKS})
        GROUP BY src_pos, author_id, word
    )
    SELECT author_id, count(*) AS books,
           (SELECT count(DISTINCT word) FROM counted c WHERE c.author_id = b.author_id)
               AS distinct_words,
           coalesce(max(overlap), 0)::BIGINT AS max_overlap,
           count(*) FILTER (coalesce(overlap, 0) = 0) AS isolated_books
    FROM {SQL_BOOKS} b
    LEFT JOIN (SELECT src_pos, sum(n * (total - n)) AS overlap FROM counted GROUP BY src_pos)
    USING (src_pos) GROUP BY author_id
"""


def combine_invoice_counts(
    country: str, invoice_numbers: GroupedValues
) -> Iterator[tuple]:
    """Yield a country's partial aggregate: invoice count, line count and max lines per invoice."""
    invoice_count = line_count = max_lines = 0
    for _, run_length, _ in invoice_numbers.runs():
        invoice_count = invoice_count + 1
        line_count = line_count + run_length
        max_lines = max(max_lines, run_length)
    yield invoice_count, line_count, max_lines


def reduce_invoice_counts(country: str, parts: GroupedValues) -> Iterator[tuple]:
    """Merge a country's partial aggregates, which must cover disjoint sets of invoices."""
    invoice_counts, line_counts, max_line_counts = zip(*parts)
    yield country, sum(invoice_counts), sum(line_counts), max(max_line_counts)


def user_combine_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice counts and sizes per country, using a combiner to handle skewed keys."""
    df = read_table(spark, data_dir, RETAIL_LINES).select("country", "invoice_no")
    aggregate_schema = "invoices bigint, line_count bigint, longest_invoice bigint"
    return reduce_groups(
        df.where("invoice_no IS NOT NULL"),
        ["country"],
        reduce_invoice_counts,
        f"country string, {aggregate_schema}",
        combiner=Combiner(combine_invoice_counts, aggregate_schema),
    )


USER_COMBINE_REDUCE_SQL = """
    SELECT country, count(*) AS invoices, sum(lines)::BIGINT AS line_count,
           max(lines) AS longest_invoice
    FROM (SELECT country, count(*) AS lines FROM retail_lines
          WHERE invoice_no IS NOT NULL GROUP BY country, invoice_no)
    GROUP BY country
"""
