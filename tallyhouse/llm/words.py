"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import lengths_to_offsets, mix64

# By default, a word is a run of anything except ASCII whitespace. Operators may override this.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def byte_flags(*patterns: str) -> bytes:
    """Build a ``bytes.translate`` table that sets bit i for bytes matching pattern i."""
    regexes = [re.compile(pattern.encode()) for pattern in patterns]
    return bytes(
        sum(
            1 << bit for bit, regex in enumerate(regexes) if regex.match(bytes([value]))
        )
        for value in range(256)
    )


_WORD_BYTES = byte_flags(WORD_PATTERN)


class Words:
    """The words in a batch of texts, indexed consecutively across it. A null text has no words.

    ``data`` holds the UTF-8 texts, each followed by a newline, with text t starting at
    ``text_starts[t]``. Word w is ``data[starts[w]:ends[w]]``. Text t has ``counts[t]`` words,
    starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = _WORD_BYTES) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        self.text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        self.data = b"\n".join([*encoded.to_pylist(), b"\n" * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches and processes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            )
            hashes[index] = int.from_bytes(digest.digest(), "little")
        return hashes

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices``, or all words by default."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def excerpts(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the substrings spanning ``counts`` words from each word in ``start_indices``."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + counts - 1].tolist(),
        )
        return pa.array([self.data[start:end] for start, end in spans], pa.string())

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, joined by single spaces."""
        indices = np.flatnonzero(mask)
        word_lists = pa.LargeListArray.from_arrays(
            indices.searchsorted(self.bounds), self.strings(indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


def rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining two shorter windows.

    The two windows passed to ``combine`` may overlap.
    """
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` words, indexed by its first word."""
    return rolling_reduce(
        word_hashes, length, lambda left, right: mix64(left * _HASH_MULTIPLIER + right)
    )
