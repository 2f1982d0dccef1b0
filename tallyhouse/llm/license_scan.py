"""Detect license notices, including edited ones, using n-gram matching and diagonal voting.

Each word trigram in a document is joined by hash to its positions in the templates. A hit at
document position d and template position t votes for the diagonal d - t. A verbatim notice puts all
its votes on one diagonal; insertions and deletions shift votes to neighbouring diagonals, which are
merged into a band. Bands with enough votes are verified by aligning their hits in order.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    lag,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import prepare_texts, store
from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.session import create_local_df

NGRAM_SIZE = 3
# Limits the size of the template n-gram table, which is broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Shorter templates must match exactly, since changing one word can name a different license.
_MIN_FUZZY_MATCH_WORDS = 12
_MAX_DIAGONAL_SHIFT = 8


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], min_coverage: float
) -> DataFrame:
    """Return one row per template n-gram, with its position and the template's match thresholds."""
    rows = []
    for template_id, (label, text, is_base) in enumerate(templates):
        words = re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))
        if len(words) < NGRAM_SIZE:
            raise ValueError(f"The template {text!r} has fewer than {NGRAM_SIZE} words")
        exact_only = is_base or len(words) < _MIN_FUZZY_MATCH_WORDS
        min_matched = len(words) if exact_only else math.ceil(min_coverage * len(words))
        max_shift = 0 if exact_only else min(_MAX_DIAGONAL_SHIFT, len(words) // 4)
        template = (template_id, label, is_base, len(words), min_matched, max_shift)
        rows += [
            (words[i : i + NGRAM_SIZE], i, template)
            for i in range(len(words) - NGRAM_SIZE + 1)
        ]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must not have over {MAX_TEMPLATE_WORDS} words in all"
        )
    schema = (
        "gram array<string>, place int, template struct<number int, label string, base boolean, "
        "length int, needed int, shift int>"
    )
    ngram_hash = xxhash64(*(col("gram")[i] for i in range(NGRAM_SIZE)))
    return create_local_df(spark, rows, schema).withColumn("hash", ngram_hash)


def _find_ngram_hits(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Join document n-grams to template n-grams, keeping at least one row per document."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        "doc_id", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    )
    exploded = tokenized.select("*", posexplode_outer("words").alias("word", "_"))
    ngram = [get("words", col("word") + i) for i in range(NGRAM_SIZE)]
    ngram_cols = [f"own_{i}" for i in range(NGRAM_SIZE)]
    doc_ngrams = exploded.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        coalesce("word", lit(0)).alias("word"),
        xxhash64(*ngram).alias("hash"),
        *(word.alias(name) for word, name in zip(ngram, ngram_cols)),
    )
    joined = doc_ngrams.join(broadcast(template_ngrams), "hash", "left")
    filtered = joined.where(col("place").isNotNull() | (col("word") == 0))
    template = when(col("gram") == array(*ngram_cols), col("template"))
    return filtered.select(
        "doc_id", "n_words", "word", "place", template.alias("template")
    )


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Merge hits on neighbouring diagonals into bands and keep those with enough votes to match."""
    diagonal = col("diagonal")
    votes = (
        hits.where(col("template").isNotNull())
        .repartition("doc_id")
        .groupBy("doc_id", "template", (col("word") - col("place")).alias("diagonal"))
        .agg(
            count("*").alias("votes"),
            collect_list(struct("word", "place")).alias("hits"),
        )
    )
    window = Window.partitionBy("doc_id", "template").orderBy(diagonal)
    is_same_band = diagonal - lag(diagonal).over(window) <= col("template.shift")
    with_band_starts = votes.withColumn("opens", when(is_same_band, 0).otherwise(1))
    bands = with_band_starts.withColumn("band", F.sum("opens").over(window))
    merged = bands.groupBy("doc_id", "template", "band").agg(
        F.sum("votes").alias("votes"), flatten(collect_list("hits")).alias("hits")
    )
    return merged.where(col("votes") * NGRAM_SIZE >= col("template.needed"))


def align_hits(hits: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Find the longest subsequence of hits that increases in both document and template position.

    Returns its start and end in the document and the number of matched words.
    """
    hits = sorted(hits, key=lambda hit: (hit[0], -hit[1]))
    tail_positions = []
    tail_indices = []
    predecessors = []
    for idx, (_, template_pos) in enumerate(hits):
        length = bisect_left(tail_positions, template_pos)
        predecessors.append(tail_indices[length - 1] if length else None)
        tail_positions[length : length + 1], tail_indices[length : length + 1] = [
            template_pos
        ], [idx]
    idx, matched = tail_indices[-1], NGRAM_SIZE
    while (prev_idx := predecessors[idx]) is not None:
        matched += min(
            NGRAM_SIZE, *(curr - prev for curr, prev in zip(hits[idx], hits[prev_idx]))
        )
        idx = prev_idx
    return hits[idx][0], hits[tail_indices[-1]][0] + NGRAM_SIZE, matched


def _align_bands(bands: pa.Array) -> pa.Array:
    spans = [
        align_hits([tuple(hit.values()) for hit in hits]) for hits in bands.to_pylist()
    ]
    return pa.array(
        spans, pa.struct(dict.fromkeys(("start", "end", "matched"), pa.int64()))
    )


def _verify_matches(bands: DataFrame) -> DataFrame:
    align_udf = arrow_udf(
        _align_bands, "struct<start bigint, end bigint, matched bigint>"
    )
    # Mark the UDF nondeterministic so Spark does not inline it into the filter and run it twice.
    spans = bands.select(
        "doc_id", "template", align_udf.asNondeterministic()("hits").alias("span")
    )
    start, end, matched = (col(f"span.{name}") for name in ("start", "end", "matched"))
    score = matched / greatest("template.length", end - start)
    match = struct(start, end, "template.label", "template.base", score.alias("score"))
    return spans.where(matched >= col("template.needed")).select(
        "doc_id", match.alias("match")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Find all occurrences of the license templates in each document's full ``text``.

    Returns one row per document with ``doc_id``, ``n_words`` and sorted ``matches``. Each match has
    ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``, ``base`` and ``score``
    (matched words divided by the longer of the template and the span). Words are runs of digits,
    letters and non-ASCII characters, with ASCII letters lowercased. Base templates and short
    templates must match exactly; for others, at least ``min_coverage`` of the words must match.
    Matches may overlap.

    A null text has no words. Rows with a null ID are dropped, and duplicate IDs keep the greatest
    text. Other columns are ignored, and empty input produces empty output.
    """
    template_ngrams = _build_template_ngrams(
        documents.sparkSession, templates, min_coverage
    )
    hits = store(_find_ngram_hits(prepare_texts(documents), template_ngrams), "hits")
    matches = _verify_matches(_find_candidate_bands(hits))
    word_counts = hits.where(col("word") == 0).select("doc_id", "n_words")
    by_document = word_counts.unionByName(matches, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    sorted_matches = sort_array(collect_list("match"))
    return by_document.agg(
        F.max("n_words").alias("n_words"), sorted_matches.alias("matches")
    )
