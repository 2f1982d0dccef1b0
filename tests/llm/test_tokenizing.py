from __future__ import annotations

import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import tokenizing
from tallyhouse.llm.production import get_tokenizer_path


def _read_tokenizer_definition(vocabulary: str = "word_bpe_49k.json") -> str:
    return Path(get_tokenizer_path()).with_name(vocabulary).read_text(encoding="utf-8")


def _make_serial_texts(numbers: range) -> list[str]:
    # Synthetic data: common words around one long word that is unique to each text.
    return [f"The serial is {number:040d}, isn't it?" for number in numbers]


def _reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def test_word_cache_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2**17)
    encoder = tokenizing._CachingEncoder(_read_tokenizer_definition())
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, 5000, 200):
            encoder.encode(pa.array(_make_serial_texts(range(start, start + 200))))
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 3 * 2**17


@pytest.mark.parametrize("remembered", [0, 2**12, 2**15])
def test_cache_eviction_does_not_change_token_ids(monkeypatch, remembered):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered)
    encoder = tokenizing._CachingEncoder(_read_tokenizer_definition())
    tokenizer = Tokenizer.from_str(_read_tokenizer_definition())
    for start in [*range(0, 200, 3), 0]:
        for texts in (_make_serial_texts(range(start, start + 5)), [""], ["serial"]):
            assert encoder.encode(pa.array(texts)).to_pylist() == _reference_token_ids(
                tokenizer, texts
            )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokenizer_batch_size_is_bounded(vocabulary):
    encoder = tokenizing._CachingEncoder(_read_tokenizer_definition(vocabulary))
    texts = _make_serial_texts(range(2000))
    tokenizer = encoder._tokenizer
    encoder._tokenizer = Mock(wraps=tokenizer)

    assert encoder.encode(pa.array(texts)).to_pylist() == _reference_token_ids(
        tokenizer, texts
    )

    calls = encoder._tokenizer.encode_batch_fast.call_args_list
    assert max(sum(map(len, call.args[0])) for call in calls) <= 2**14
