from __future__ import annotations

import random
from itertools import accumulate, combinations, permutations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.bins import best_fit_decreasing, swap_search
from tallyhouse.llm.production import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import rows, sort_rows


def test_swap_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    greedy_bins = best_fit_decreasing(lengths, 10)
    assert (greedy_bins.max() + 1, swap_search(lengths, greedy_bins, 10).max() + 1) == (
        3,
        2,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_swap_search_stops_at_local_optimum(lengths):
    lengths = np.array(lengths)
    greedy_bins = best_fit_decreasing(lengths, 30)
    bins = swap_search(lengths, greedy_bins, 30)
    bin_items = [lengths[bins == bin_id].tolist() for bin_id in range(bins.max() + 1)]
    assert bins.max() <= greedy_bins.max() and all(
        0 < sum(items) <= 30 for items in bin_items
    )
    if len(bin_items) == -(-lengths.sum() // 30):
        return
    for bin_a, bin_b in permutations(
        [items for items in bin_items if sum(items) < 30], 2
    ):
        subset_sums = [0, *bin_a, *map(sum, combinations(bin_a, 2))]
        for delta in {
            item - subset_sum for item in bin_b for subset_sum in subset_sums
        }:
            max_load = max(sum(bin_a) + delta, sum(bin_b) - delta)
            assert max_load > 30 or max_load <= max(sum(bin_a), sum(bin_b))


@pytest.fixture(scope="module")
def written():
    rng = random.Random(3)
    tricky_text = "It's ~ a~ ~~ <|endoftext|>x <|ENDOFTEXT|> J\u030c 'll ΟΔΟΣ é ́ İ 12,5 €　日本 \x1c\x85"
    noise = "".join(rng.choices(tricky_text, k=20_000))
    texts = [*EDGE_CASE_TEXTS, tricky_text, noise, "a " * 63, "a " * 64, "b " * 5000]
    texts += [" ".join(prose(rng, rng.randint(1, 15))) for _ in range(150)]
    return [*enumerate(texts), (7, texts[7]), (None, "no id")]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_all_tokens(
    spark, monkeypatch, written, vocabulary
):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 60)
    path = str(Path(get_tokenizer_path()).with_name(vocabulary))
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in written:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    packed_df = packing.pack_documents(documents(spark, written), path, capacity=64)

    pieces = packed_df.collect()
    assembled = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    unpacked = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ]
    assert sort_rows(unpacked) == sort_rows(expected)
    for row in assembled:
        spans = sorted(
            (p.offset, p.length) for p in pieces if p.sequence_id == row.sequence_id
        )
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == row.offsets and end == len(sequences[row.sequence_id]) <= 64
    assert len(sequences) <= sum(map(len, sequences.values())) / 64 + 4


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(packing.pack_documents(documents(spark, []), get_tokenizer_path())) == []
    )
