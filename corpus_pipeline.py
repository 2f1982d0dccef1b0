"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Empty input produces empty output.

Usage: ``corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tallyhouse.folders import new_scratch_path, temporary_scratch
from tallyhouse.llm import production
from tallyhouse.llm.frames import deduplicate_by_key
from tallyhouse.llm.jaccard_join import near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.session import build_session


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on these documents and ``labels``.

    Rows are scored on text only, with null text treated as empty. If there are no labels, all rows
    are kept.
    """
    model = train_quality_model(docs, production.read_training_labels(spark, sf_dir))
    scored_df = score_quality(_select_with_row_struct(docs, "text"), model)
    return scored_df.where(col("score") >= production.MINIMUM_QUALITY).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts with no words are never treated as duplicates. Rows with a null ID are dropped, and rows
    with the same ID are deduplicated by keeping the maximum text value.
    """
    canonical_ids_df = (
        near_duplicates(docs)
        .where(col("doc_id") == col("component_id"))
        .select("doc_id")
    )
    deduped_df = deduplicate_by_key(docs, "doc_id", first_by="text")
    return (
        _select_with_row_struct(deduped_df, "doc_id")
        .join(canonical_ids_df, "doc_id", "left_semi")
        .select("row.*")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mixture, emitting each zero, one or two times.

    Null is treated as a distinct source. Rows with a null ID are dropped, and the rest are
    deduplicated by ID before sampling.
    """
    deduped_df = deduplicate_by_key(docs, "doc_id", first_by="text")
    mixture = mix_sources(
        deduped_df,
        production.SOURCE_WEIGHTS,
        production.BUDGET_SHARE,
        production.MAX_EPOCHS,
    )
    return (
        _select_with_row_struct(deduped_df, "doc_id")
        .join(mixture.schedule, "doc_id")
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each chunk's token IDs and position in its sequence."""
    tokenizer_path = production.get_tokenizer_path()
    return pack_documents(
        docs, tokenizer_path, production.SEQUENCE_TOKENS, production.END_ID
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact),
    ("mixing", resample_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Each stage writes to ``<output_dir>/<stage>``, which must not already exist. ``output_dir``
    defaults to a shared scratch directory. A stage's intermediate results are deleted as soon as
    its output is written.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = production.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
