"""Quality classifier: a calibrated two-layer MLP over pooled random-indexing word vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.network import MLPClassifier, fit_mlp
from tallyhouse.llm.word_vectors import (
    NUM_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_EXAMPLES = 20_000


class QualityModel(NamedTuple):
    """Word vectors and the classifier trained on them. About 8 MB regardless of corpus size."""

    vectors: np.ndarray
    network: MLPClassifier


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return ``text``, ``quality`` and hash ``lot`` for the labelled ids with the lowest hashes."""
    labels_by_doc = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    matched_labels = labels_by_doc.agg(
        F.min("quality").cast("int").alias("quality")
    ).join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("lot", xxhash64(lit(seed), "doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    return documents.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all documents and a ``labels.quality`` (0/1) classifier on a sample.

    The classifier uses at most ``max_examples`` labelled documents, sampled by a hash of
    ``doc_id``. Null labels and labels with no matching document are ignored; conflicting labels
    resolve to 0. If either class is missing, the model predicts a constant score, which is 0.5 when
    there are no labels.
    """
    vectors = learn_word_vectors(documents)

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_blobs(
            pool_word_vectors(texts, vectors).ravel(),
            np.arange(len(texts) + 1) * NUM_FEATURES,
        )

    examples = _sample_training_examples(documents, labels, max_examples, seed)
    features_df = examples.select(
        "lot", extract_features("text").alias("features"), "quality"
    )
    sample = features_df.orderBy("lot", "features").limit(max_examples).toArrow()
    features = arrays.from_blobs(sample["features"], np.float32).reshape(
        -1, NUM_FEATURES
    )
    return QualityModel(vectors, fit_mlp(features, sample["quality"].to_numpy(), seed))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the row's full ``text`` is good quality.

    The score depends only on the text, and null text is scored as an empty string. All rows and
    columns are preserved, except that an existing ``score`` column is overwritten.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(pool_word_vectors(texts, model.vectors))
        )

    return documents.withColumn("score", score(sanitize_text()))
