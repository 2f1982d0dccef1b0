from __future__ import annotations

import random
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map

from tallyhouse.llm import components
from tallyhouse.llm.frames import prepare_texts, deduplicate_by_key
from tallyhouse.llm.ordered import with_running_totals, with_successor
from tallyhouse.llm.suffixes import suffix_array
from tallyhouse.llm.words import Words, ngram_hashes
from tallyhouse.session import create_local_df
from tests.llm.corpora import find_connected_components, documents, split_words
from tests.support import rows, count_shuffles

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\0é😀 \n\x0b ", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    all_words = sum(expected, [])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == all_words
    assert words.joined(np.ones(len(all_words), bool)).to_pylist() == [
        *map(" ".join, expected)
    ]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_hashes_depend_on_every_byte_of_a_word_and_every_word_of_an_ngram():
    texts = [
        "a" * pos + "b" + "a" * (length - pos)
        for length in range(90)
        for pos in range(length)
    ]
    assert len(set(Words(pa.array(texts)).hashes())) == len(texts)
    hashes = Words(pa.array(["a " * 60 + "b " + "a " * 60])).hashes()
    assert len(set(ngram_hashes(hashes, 50))) == 51


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    order, lcp = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in order] == suffixes
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 14), st.integers(0, 14))),
    st.booleans(),
    st.randoms(),
)
def test_summarize_links_preserves_components_and_weighted_degrees(
    cells, same_block, rng
):
    ids = np.array(rng.sample(range(-50, 50), 30))
    left = ids[:15]
    right = ids[:15] if same_block else ids[15:]
    adjacency = np.array(
        [[(row, column) in cells for column in range(15)] for row in range(15)]
    )
    adjacency = np.triu(adjacency, 1) if same_block else adjacency
    links = [(left[row], right[column]) for row, column in np.argwhere(adjacency)]
    blocks = (components.Nodes(block, block + 51) for block in (left, right))
    assert components.summarize_links(adjacency, *blocks).tolist() == sorted(
        [node, root, sum(sum(link) - node + 51 for link in links if node in link)]
        for node, (root, n_links) in find_connected_components(ids, links).items()
        if n_links
    )


def test_connected_components_handles_chains_and_stars_too_large_for_one_task(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 20)
    ids = random.Random(1).sample(range(-300, 300), 300)
    edges = [
        *pairwise(ids[:80]),
        *((ids[80], leaf) for leaf in ids[81:]),
        (ids[0], ids[0]),
    ]
    result_df = components.connected_components(
        create_local_df(spark, edges * 2, "node long, parent long")
    )
    expected = [
        (node, root)
        for node, (root, _) in find_connected_components(ids, edges).items()
    ]
    assert rows(result_df) == sorted(pair for pair in expected if pair[0] != pair[1])


@pytest.fixture
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_running_totals_carry_across_range_partitions(spark, many_ranges):
    records = [(min(i % 9, 2), i, i % 7) for i in range(300)]
    df = create_local_df(spark, records, "owner int, at int, amount int")
    result_df = with_running_totals(df, ["at"], {"sum": "amount"}, within=["owner"])
    for owner in range(3):
        expected = list(
            accumulate(amount for key, _, amount in records if key == owner)
        )
        assert [
            row[1]
            for row in rows(result_df.where(f"owner = {owner}").select("at", "sum"))
        ] == expected


def test_successor_wraps_around_to_first_row(spark, many_ranges):
    for ids in ([4], [-(2**63), *range(0, 200, 7), 2**63 - 1]):
        result_df = with_successor(
            create_local_df(spark, zip(ids), "id long"), "id", "next"
        )
        assert rows(result_df) == list(zip(ids, [*ids[1:], ids[0]]))


def test_deduplication_shuffles_only_when_ids_are_duplicated(spark):
    assert count_shuffles(prepare_texts(documents(spark, [(1, "a"), (2, "a")]))) == 0
    duplicates_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (None, "c"), (2, None)]
    )
    assert rows(prepare_texts(duplicates_df)) == [(1, "b"), (2, "")]
    with_map_df = duplicates_df.withColumn("map", create_map("key", "text"))
    deduped_df = deduplicate_by_key(with_map_df, "doc_id", first_by="text")
    assert rows(deduped_df.select("doc_id", "map.extra")) == [(1, "b"), (2, None)]
