"""Queries that run each operator on a full table in a data directory, with one row per input row.

Each ``<NAME>_SQL`` constant is a DuckDB reference query for the columns that SQL can express.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import production
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.jaccard_join import near_duplicates
from tallyhouse.llm.license_scan import scan_licenses
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import pack_pieces, estimate_num_shards
from tallyhouse.llm.production import read_corpus
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tokenizing import tokenize_into_pieces


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir))


_COMPONENTS_SQL = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT links.a, reach.other FROM reach JOIN links ON links.b = reach.id
    WHERE reach.other < links.a),
components AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reach GROUP BY id)
"""
_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle FROM worded WHERE len(words) > 0),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)),
{_COMPONENTS_SQL}
SELECT id AS doc_id, n AS n_shingles, component_id, n_links FROM nodes JOIN components USING (id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_corpus(spark, data_dir)
    model = train_quality_model(
        documents, production.read_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= production.MINIMUM_QUALITY).cast("int")
    return score_quality(documents, model).select(
        "doc_id",
        production.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum of its token ids."""
    documents = read_corpus(spark, data_dir)
    capacity = production.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        documents, production.get_tokenizer_path(), capacity, production.END_ID
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksums, capacity, estimate_num_shards(documents))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.98),
{_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a mix 1.5 times the size of the corpus."""
    return mix_sources(
        read_corpus(spark, data_dir),
        production.SOURCE_WEIGHTS,
        production.BUDGET_SHARE,
        production.MAX_EPOCHS,
    ).documents


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, by base phrases and by all templates."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.base)
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


LICENSE_REPORT_SQL = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([CASE
        WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
    END FOR i IN range(len(words))]) AS label FROM worded)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word windows that occur in an earlier document."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)])
            AS run
    FROM worded),
judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM places),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
