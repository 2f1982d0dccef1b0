"""Cover trees over bounded blocks of points, and dual-tree search for close pairs.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor".
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_segment_ids, ranges, run_offsets

# Accuracy of near-zero distances computed from dot products. Pruning allows for this error.
DISTANCE_TOLERANCE = 1e-6
# float32 rounding error is 2**-24, and the terms summed in ``candidate_ball_pairs`` total under 32.
_ERROR_PER_TERM = 2**-19


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_tree_order(
    points: np.ndarray, finest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cover tree order of unit vectors and the level at which each becomes a centre.

    A node at level l is a contiguous range of points, centre first, all within ``2 / 2**l`` of
    that centre. Its children's centres, which include its own, are more than half that distance
    apart. Below a radius of ``finest`` every point is a leaf.
    """
    depth = max(1, int(np.log2(2 / finest)) + 1)
    order = np.arange(len(points))
    levels = np.full(len(points), depth, np.uint8)
    levels[0] = 0
    for level in range(1, depth):
        min_cosine = 1 - (2 / 2**level) ** 2 / 2
        for start, end in pairwise(run_offsets(levels < level).tolist()):
            if end - start == 1:
                continue
            members = points[order[start:end]]
            centres = np.full(len(members), -1)
            for candidate in range(len(members)):
                if centres[candidate] < 0:
                    is_covered = members[candidate:] @ members[candidate] >= min_cosine
                    centres[candidate:][
                        is_covered & (centres[candidate:] < 0)
                    ] = candidate
                    centres[candidate] = candidate
            child_order = np.argsort(centres, kind="stable")
            order[start:end] = order[start:end][child_order]
            levels[start + 1 : end][np.diff(centres[child_order]) > 0] = level
    return order, levels


class Balls(NamedTuple):
    """Bounding balls of tree nodes: unit-vector centres and covering radii."""

    centres: np.ndarray
    radii: np.ndarray


def candidate_ball_pairs(
    left_balls: Balls, right_balls: Balls, min_cosine: float
) -> np.ndarray:
    """Return a mask of the ball pairs that may contain points with cosine >= ``min_cosine``.

    With half the threshold distance added to the radii r and s, the centres x and y must satisfy
    ``x.y + rs + (r**2 - 1) / 2 + (s**2 - 1) / 2 >= 0``, which is a single matrix product. It is
    computed in single precision, with a margin for the worst-case rounding error.
    """

    def augment(balls: Balls, direction: int) -> np.ndarray:
        radii = balls.radii + chord_distance(min_cosine) / 2 + DISTANCE_TOLERANCE
        terms = [(radii**2 - 1) / 2, np.ones(len(radii))][::direction]
        return np.hstack(
            [balls.centres, np.column_stack([radii, *terms])], dtype=np.float32
        )

    left = augment(left_balls, 1)
    right = augment(right_balls, -1)
    return left @ right.T >= -_ERROR_PER_TERM * left.shape[1]


class CoverTree:
    """A cover tree over points and levels ordered by ``build_tree_order``."""

    def __init__(self, points: np.ndarray, levels: np.ndarray) -> None:
        self.points = points
        self.depth = int(levels.max())
        self._bounds, self._radii = [], []
        for level in range(self.depth + 1):
            offsets = run_offsets(levels <= level)
            centres = points[offsets[lengths_to_segment_ids(np.diff(offsets))]]
            distances = chord_distance(np.einsum("ij,ij->i", points, centres))
            self._bounds.append(offsets)
            self._radii.append(np.maximum.reduceat(distances, offsets[:-1]))

    @property
    def radius(self) -> float:
        """The maximum distance from the root's centre to any point."""
        return float(self._radii[0][0])

    def children(
        self, level: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Balls]:
        """Return the children of ``nodes``, each child's parent index in ``nodes``, and their balls.

        A node is identified by the index of its centre. A leaf is its own only child.
        """
        parent_offsets, child_offsets = (
            self._bounds[min(lvl, self.depth)] for lvl in (level, level + 1)
        )
        starts = np.searchsorted(child_offsets, nodes)
        counts = (
            np.searchsorted(
                child_offsets,
                parent_offsets[np.searchsorted(parent_offsets, nodes) + 1],
            )
            - starts
        )
        child_idx = ranges(starts, counts)
        radii = self._radii[min(level + 1, self.depth)][child_idx]
        return (
            child_offsets[child_idx],
            lengths_to_segment_ids(counts),
            Balls(self.points[child_offsets[child_idx]], radii),
        )


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return a mask of the point pairs with cosine >= ``min_cosine``, using dual-tree traversal.

    All candidate node pairs descend one level at a time. A pair is pruned, along with its
    subtrees, once the distance between its centres exceeds the threshold distance plus both
    covering radii. The remaining leaves are compared in double precision.
    """
    adjacency = np.zeros((len(left.points), len(right.points)), bool)
    left_nodes = right_nodes = np.zeros(1, np.int64)
    is_candidate = np.ones((1, 1), bool)
    for level in range(max(left.depth, right.depth)):
        left_nodes, left_parents, left_balls = left.children(level, left_nodes)
        right_nodes, right_parents, right_balls = right.children(level, right_nodes)
        is_candidate = is_candidate.take(right_parents, axis=1)[left_parents]
        is_candidate &= candidate_ball_pairs(left_balls, right_balls, min_cosine)
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        if not row_mask.any():
            return adjacency
        left_nodes = left_nodes[row_mask]
        right_nodes = right_nodes[col_mask]
        is_candidate = is_candidate[row_mask].compress(col_mask, axis=1)
    adjacency[np.ix_(left_nodes, right_nodes)] = (
        left.points[left_nodes] @ right.points[right_nodes].T >= min_cosine
    )
    return adjacency
