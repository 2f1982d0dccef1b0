"""A word-level FM-index for a single shard, with matching statistics queries.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications", and Ohlebusch,
Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes". All operations are vectorised so that thousands of searches run in one batch.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, ranges
from tallyhouse.llm.suffixes import suffix_array

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence of integers below ``alphabet_size``, stored as one bit vector per tree level.

    The nodes of each level are stored contiguously, 0-bit nodes first, so no pointers are needed.
    """

    def __init__(self, values: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for shift in reversed(range(max(1, (alphabet_size - 1).bit_length()))):
            bits = (values >> shift & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            packed = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(packed))
            self._levels.append(
                (shift, packed, ones_before, len(bits) - ones_before[-1])
            )
            values = np.concatenate([values[~bits], values[bits]])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros((1, alphabet_size), np.int64)
        )[0][0]

    def _descend(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its value's leaf and flag the ranges that contain a smaller value."""
        has_smaller = np.zeros(len(values), bool)
        for shift, packed, ones_before, total_zeros in self._levels:
            word_idx = bounds >> 6
            ones = ones_before[word_idx] + np.bitwise_count(
                packed[word_idx] & _LOW_BIT_MASKS[bounds & 63]
            )
            zeros = bounds - ones
            goes_right = (values >> shift & 1).astype(bool)
            has_smaller |= goes_right & (zeros[0] < zeros[-1])
            bounds = np.where(goes_right, total_zeros + ones, zeros)
        return bounds, has_smaller

    def rank(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``values[i]`` before each position in ``bounds[:, i]``."""
        return self._descend(values, bounds)[0] - self._leaf_starts[values]

    def has_smaller(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return whether the range ``bounds[:, i]`` contains a value less than ``values[i]``."""
        return self._descend(values, bounds)[1]


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    indices = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices


class FMIndex:
    """An index of text segments, stored as a Burrows-Wheeler transform in a wavelet tree.

    Each segment has an owner ID. ``symbols`` holds the concatenated segments, encoded as integers
    starting at 1. Neither the text nor its suffix array is retained.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> None:
        offsets = lengths_to_offsets(lengths + 1)
        text = np.zeros(offsets[-1], np.int64)
        text[ranges(offsets[:-1], lengths)] = symbols
        # Unique separators prevent common prefixes from extending across segment boundaries.
        sort_keys = text.copy()
        sort_keys[offsets[1:] - 1] = -np.arange(len(lengths))
        suffix_order, lcp = suffix_array(sort_keys)

        self._size = len(text)
        self._symbols_below = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_order - 1], len(self._symbols_below))
        self._owner_ids, owner_ranks = np.unique(owners, return_inverse=True)
        self._owners = WaveletTree(
            np.repeat(owner_ranks, lengths + 1)[suffix_order], len(self._owner_ids) + 1
        )
        self._common = np.append(lcp, 0).astype(np.min_scalar_type(lengths.max()))
        prev_smaller = _previous_smaller(self._common)
        next_smaller_rev = _previous_smaller(self._common[::-1])
        self._enclosing = np.array(
            [prev_smaller, self._size - next_smaller_rev[::-1]], np.int32
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query segments.

        Only indexed segments with a smaller owner ID than the query's can match. Symbol 0 represents
        any out-of-vocabulary word. Each query is scanned right to left. While the match can be
        extended, a backward search step narrows the suffix array interval; otherwise the match is
        truncated on the right until the interval widens.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        offsets = lengths_to_offsets(lengths)
        starts, positions = offsets[:-1], offsets[1:] - 1
        owner_limits = np.searchsorted(self._owner_ids, owners)
        current_len = np.zeros(len(lengths), np.int64)
        bounds = np.array([current_len, current_len + self._size])
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            owner_limits = owner_limits[active]
            current_len = current_len[active]
            bounds = bounds[:, active]
            query_symbols = symbols[positions]

            narrowed = self._symbols_below[query_symbols] + self._transform.rank(
                query_symbols, bounds
            )
            can_extend = (query_symbols > 0) & self._owners.has_smaller(
                owner_limits, narrowed
            )
            no_match = (query_symbols == 0) | (~can_extend & (current_len == 0))
            max_lcp_bound = np.where(
                self._common[bounds[0]] >= self._common[bounds[1]], *bounds
            )
            max_lcp_bound[no_match] = 0

            bounds = np.where(can_extend, narrowed, self._enclosing[:, max_lcp_bound])
            current_len = np.where(
                can_extend, current_len + 1, self._common[max_lcp_bound]
            )
            match_lengths[positions] = current_len
            positions -= can_extend | no_match
        return match_lengths
