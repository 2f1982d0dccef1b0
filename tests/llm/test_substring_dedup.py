from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    concat_ws,
    count_distinct,
    lit,
)

from tallyhouse.llm.fm_index import FMIndex, WaveletTree
from tallyhouse.llm.routing import route_windows
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_random_ids,
    prose,
    split_words,
)
from tests.support import rows

PIECES_STRATEGY = st.lists(
    st.tuples(st.integers(-2, 3), st.text("abc", min_size=1, max_size=25)),
    min_size=1,
    max_size=6,
)


def brute_force_dedup(texts, window):
    seen, expected = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        removed_runs = [
            [*run]
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append((doc_id, len(words), len(removed), spans, deduped_text))
    return expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 10), max_size=200), st.data())
def test_wavelet_tree_queries_match_linear_scan(values, data):
    tree = WaveletTree(np.array(values, int), 11)
    symbols = np.arange(11)
    low, high = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    bounds = np.repeat([[low], [high]], 11, axis=1)
    assert tree.rank(symbols, bounds)[1].tolist() == [
        values[:high].count(n) for n in symbols
    ]
    assert (
        tree.has_smaller(symbols, bounds)
        == (symbols > min(values[low:high], default=99))
    ).all()


@settings(deadline=None)
@given(PIECES_STRATEGY, PIECES_STRATEGY)
def test_matching_statistics_match_brute_force(indexed, streamed):
    alphabet = sorted({letter for _, text in indexed for letter in text})

    def encode(pieces):
        doc_ids, texts = zip(*pieces)
        symbols = ["".join(alphabet).find(letter) + 1 for letter in "".join(texts)]
        return np.array(symbols), np.array([*map(len, texts)]), np.array(doc_ids)

    def longest_match(doc_id, suffix):
        earlier_text = "$".join(text for other_id, text in indexed if other_id < doc_id)
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_text
        )

    expected = [
        longest_match(doc_id, text[pos:])
        for doc_id, text in streamed
        for pos in range(len(text))
    ]
    assert (
        FMIndex(*encode(indexed)).matching_statistics(*encode(streamed)).tolist()
        == expected
    )


@pytest.fixture(scope="module")
def texts():
    """Exact and near duplicates, passages of 49 to 51 words, periodic texts and edge cases."""
    rng = random.Random(5)
    original = prose(rng, 300)
    passage = prose(rng, 90)
    long_doc = prose(rng, 4000)
    word_lists = [
        apply_random_edits(rng, original, rng.randint(0, 8)) for _ in range(40)
    ]
    word_lists += [prose(rng, 30) + passage + prose(rng, 30) for _ in range(30)]
    for length in (49, 50, 51):
        shared = prose(rng, length)
        word_lists += [shared, [f"a{length}", *shared, "b"], [*shared, "c", *shared]]
    word_lists += [
        long_doc,
        long_doc[1000:3500],
        ["ha"] * 700,
        ["ha"] * 55,
        ["a", "b", "c"] * 90,
    ]
    word_lists += [["b", "c", "a"] * 17, *(prose(rng, 150, 3) for _ in range(10))]
    doc_texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    return assign_random_ids(
        rng, [*doc_texts, " ".join(passage).upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize(
    ("window", "shard_words", "holders"),
    [(50, 200_000, 64), (50, 20_000, 2), (7, 9000, 4), (1, 9000, 8)],
)
def test_removed_words_match_brute_force(spark, texts, window, shard_words, holders):
    result_df = remove_repeated_passages(
        documents(spark, texts.items()), window, shard_words, holders
    )
    assert rows(result_df) == brute_force_dedup(texts, window)


def test_frequent_passage_is_indexed_once_and_replicated_across_shards(spark):
    unique_context = array_join(array_repeat(concat(lit("own"), "id"), 30), " ")
    text = concat_ws(
        " ", unique_context, lit(" ".join(f"p{i}" for i in range(60))), unique_context
    )
    pieces_df = route_windows(
        spark.range(3000).select("id", text).toDF("doc_id", "text"), 50, 64
    )
    roles_df = pieces_df.groupBy("role").agg(
        count_distinct("doc_id"), F.min("replicas")
    )
    assert rows(roles_df) == [("indexed", 1, 64), ("streamed", 2999, 64)]


def test_duplicate_row_does_not_match_itself(spark):
    text = " ".join(prose(random.Random(6), 80))
    result_df = remove_repeated_passages(
        documents(spark, [(1, text), (1, text), (None, text)])
    )
    assert rows(result_df) == [(1, 80, 0, [], text)]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
