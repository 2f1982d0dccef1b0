"""Suffix array construction by prefix doubling, for shards of bounded size."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import mark_run_starts


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' sort order and 1-based dense ranks, with a trailing sentinel rank of 0."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys) + 1, np.int32)
    ranks[order] = np.cumsum(mark_run_starts(keys[order]), dtype=np.int32)
    return order, ranks


def suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with its predecessor.

    If ``depth`` is given, suffixes are sorted by at least their first ``depth`` symbols, and LCP
    lengths are capped at ``depth``.
    """
    size = len(symbols)
    depth = size if depth is None else depth
    order, ranks = _dense_rank(symbols)
    ranks_by_level = [ranks]
    while (
        prefix_length := 1 << (len(ranks_by_level) - 1)
    ) < depth and ranks.max() < size:
        keys = ranks[:size].astype(np.int64) << 32
        keys[: size - prefix_length] |= ranks[prefix_length:size]
        order, ranks = _dense_rank(keys)
        ranks_by_level.append(ranks)
    lcp = np.zeros(size, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        prev_positions = order[:-1] + lcp[1:]
        positions = order[1:] + lcp[1:]
        lcp[1:] += (ranks[prev_positions] == ranks[positions]).astype(np.int64) << level
    return order, np.minimum(lcp, depth)
