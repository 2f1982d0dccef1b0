"""Bin packing within one shard: best-fit decreasing, improved by swaps between underfull bins."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin that fits. Ties are broken by index."""
    bin_ids = np.zeros(len(lengths), np.int64)
    num_bins = 0
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids


def _subsets_by_total_length(
    items: np.ndarray, lengths: np.ndarray
) -> dict[int, tuple[int, ...]]:
    """Map each total length achievable with at most two items to one subset with that total."""
    items_by_length: dict[int, list[int]] = {}
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        items_by_length.setdefault(length, []).append(item)
    candidates = [
        (length, item)
        for length, group in items_by_length.items()
        for item in group[:2]
    ]
    pairs = {a[0] + b[0]: (a[1], b[1]) for a, b in combinations(candidates, 2)}
    return pairs | {length: (item,) for length, item in candidates} | {0: ()}


class _SwapSearch:
    """Local search that swaps one item for zero, one or two items from another bin.

    Moving a net length d from a bin with fill g to a bin with fill f increases the sum of squared
    fills by 2d(f - g + d). Maximizing this sum fills some bins while emptying others.
    """

    def __init__(self, lengths: np.ndarray, bin_ids: np.ndarray, capacity: int) -> None:
        self.bins = bin_ids.copy()
        self._lengths, self._capacity = lengths, capacity
        self.fills = np.bincount(bin_ids, lengths).astype(np.int64)

    def improve(self, target_bin: int) -> bool:
        """Apply the best improving swap with another underfull bin. Return False if none exists."""
        fill = self.fills[target_bin]
        source_fills = self.fills[self.bins]
        candidates = np.flatnonzero(
            (source_fills < self._capacity) & (self.bins != target_bin)
        )
        if not 0 < fill < self._capacity or not len(candidates):
            return False
        subsets = _subsets_by_total_length(
            np.flatnonzero(self.bins == target_bin), self._lengths
        )
        totals = np.array(sorted(subsets))
        lengths = self._lengths[candidates]
        source_fills = source_fills[candidates]
        # The gain is convex in d, so the optimum is the smallest or the largest subset that fits.
        max_in = self._capacity - fill
        max_out = self._capacity - source_fills
        smallest_idx = np.minimum(
            np.searchsorted(totals, lengths - max_in), len(totals) - 1
        )
        largest_idx = np.searchsorted(totals, lengths + max_out, "right") - 1
        deltas = lengths - totals[np.array([smallest_idx, largest_idx])]
        gains = (
            deltas
            * (fill - source_fills + deltas)
            * ((deltas <= max_in) & (-deltas <= max_out))
        )
        bound_idx, best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[bound_idx, best_idx] <= 0:
            return False
        item = candidates[best_idx]
        delta = deltas[bound_idx, best_idx]
        source_bin = self.bins[item]
        self.bins[list(subsets[lengths[best_idx] - delta])] = source_bin
        self.bins[item] = target_bin
        self.fills[target_bin] += delta
        self.fills[source_bin] -= delta
        return True


def swap_search(lengths: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Improve a packing until no improving swap remains or the bin count reaches its lower bound.

    Empty bins are dropped and the remaining bins are renumbered from 0.
    """
    search = _SwapSearch(lengths, bin_ids, capacity)
    min_bins = -(-lengths.sum() // capacity)
    improved = True
    while improved and np.count_nonzero(search.fills) > min_bins:
        improved = False
        underfull_bins = np.flatnonzero(search.fills < capacity)
        for target_bin in underfull_bins[
            np.argsort(search.fills[underfull_bins], kind="stable")
        ]:
            while search.improve(target_bin):
                improved = True
    return np.unique(search.bins, return_inverse=True)[1]
