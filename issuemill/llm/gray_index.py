"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance self-joins.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Neighbours in Gray code order differ in few bits. Each node stores the bits common to all fingerprints in its subtree,
so the distance between two nodes is a lower bound for every pair of their descendants and never decreases with depth.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The traversal keeps at most four times this many node pairs in memory per level.
PAIRS_PER_STEP = 1 << 15


class TreeLevel(NamedTuple):
    """Per-node arrays for one level: the mask of common bits, their values, and the first and last cell spanned."""

    mask: np.ndarray
    pattern: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected binary Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A single tree over one or more cells (buckets). Only fingerprints in the same cell are paired."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), cells))
        cells = cells[self._order]
        self._levels = [
            TreeLevel(
                np.full(len(cells), ~np.uint64(0)),
                fingerprints[self._order],
                cells,
                cells,
            )
        ]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(_build_parent_level(self._levels[-1]))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each pair within ``max_distance`` bits exactly once, in size-bounded batches."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield self._order[left[left != right]], self._order[
                    right[left != right]
                ]
                continue
            left, right = _find_close_child_pairs(
                self._levels[height - 1], left, right, max_distance
            )
            for start in range(0, len(left), PAIRS_PER_STEP):
                stack.append(
                    (
                        height - 1,
                        left[start : start + PAIRS_PER_STEP],
                        right[start : start + PAIRS_PER_STEP],
                    )
                )

    def roots(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component, streaming close pairs into union-find."""
        parents = np.arange(len(self._order))
        for left, right in self.close_pairs(max_distance):
            while len(left):
                left = _find_roots(parents, left)
                right = _find_roots(parents, right)
                left, right = left[left != right], right[left != right]
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        return _find_roots(parents, np.arange(len(parents)))


def _build_parent_level(level: TreeLevel) -> TreeLevel:
    left = np.arange(0, len(level.mask), 2)
    right = np.minimum(left + 1, len(level.mask) - 1)
    mask = (
        level.mask[left]
        & level.mask[right]
        & ~(level.pattern[left] ^ level.pattern[right])
    )
    return TreeLevel(
        mask, level.pattern[left] & mask, level.first_cell[left], level.last_cell[right]
    )


def _find_close_child_pairs(
    level: TreeLevel, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
    right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
    is_valid = (left <= right) & (right < len(level.mask))
    left, right = left[is_valid], right[is_valid]
    differing_bits = (
        (level.pattern[left] ^ level.pattern[right])
        & level.mask[left]
        & level.mask[right]
    )
    is_close = (np.bitwise_count(differing_bits) <= max_distance) & (
        level.last_cell[left] >= level.first_cell[right]
    )
    return left[is_close], right[is_close]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, applying path compression to ``parents`` in place."""
    while True:
        node_parents = parents[nodes]
        grandparents = parents[node_parents]
        if np.array_equal(node_parents, grandparents):
            return node_parents
        parents[nodes] = grandparents
