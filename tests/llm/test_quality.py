from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.network import fit_mlp, fit_temperature
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.word_vectors import (
    EMBEDDING_DIM,
    learn_word_vectors,
    pool_word_vectors,
)
from tallyhouse.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import column, rows


def labels(spark, records):
    return create_local_df(spark, records, "doc_id long, quality int")


def test_words_in_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    texts = ["the cat eats fish", "the dog eats fish", "a red car drives"] * 20
    df = documents(spark, enumerate(texts))
    vectors = learn_word_vectors(df)
    cat, dog, car = pool_word_vectors(pa.array(["cat", "dog", "car"]), vectors)[
        :, :EMBEDDING_DIM
    ]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and abs(cat @ car) < 0.5
    assert (vectors == learn_word_vectors(df.coalesce(1))).all()


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-4 * features[:, 0] * features[:, 1]))
    network = fit_mlp(
        features[:10_000], (rng.random(10_000) < true_probs[:10_000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(features[10_000:]) - true_probs[10_000:]).mean()
        < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_model_trained_on_capped_sample_classifies_held_out_text(spark):
    rng = random.Random(3)
    # Synthetic low-quality text: delimited lists, all caps and repeated words.
    corruptions = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda w: f"{w[0]} " * len(w),
    ]
    formatters = [" ".join if i % 3 else rng.choice(corruptions) for i in range(600)]
    texts = [formatter(prose(rng, rng.randint(20, 200))) for formatter in formatters]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 600),
        (None, texts[1]),
        (1, texts[1]),
        (700, "long " * 300_000),
    ]
    df = documents(spark, [*enumerate(texts), *edge_cases])
    train_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)]

    model = train_quality_model(
        df, labels(spark, [*train_labels, (5, None), (999, 0), (None, 1)]), 200
    )

    scored_df = score_quality(df, model)
    scores = dict(rows(scored_df.select("doc_id", "score")))
    assert scored_df.columns == df.columns and scored_df.count() == df.count()
    assert np.mean([(scores[n] >= 0.3) == (n % 3 > 0) for n in range(400, 600)]) >= 0.98
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[600] == scores[601] and scores[None] == scores[1]


def test_scores_are_constant_without_both_label_classes(spark):
    df = documents(spark, [(1, "a"), (2, None)])
    for train_labels, expected in [
        ([], 0.5),
        ([(1, 1), (2, 1)], 0.75),
        ([(1, 1), (1, 0)], 1 / 3),
    ]:
        scored_df = score_quality(
            df, train_quality_model(df, labels(spark, train_labels))
        )
        assert column(scored_df, "score") == pytest.approx([expected] * 2)
    empty_df = documents(spark, [])
    assert (
        rows(score_quality(empty_df, train_quality_model(empty_df, labels(spark, []))))
        == []
    )
