"""A character language model with interpolated Kneser-Ney smoothing, stored in sorted arrays of 64-bit hashes.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). An n-gram is a row of
code points: the context followed by the predicted character.
"""

from typing import NamedTuple

import numpy as np

CODE_POINTS = 0x110000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SortedTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel:
    """Stores, per order, the discounted probability of each n-gram and the backoff weight of each context."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Fit the model on distinct highest-order n-grams. With no n-grams, it is uniform over all code points."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        self._orders: list[tuple[SortedTable, SortedTable]] = []
        while ngrams.size:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_indices, successor_counts = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_indices, counts)
            hashes = hash_rows(ngrams)
            discounted_probs = (counts - discount) / context_totals[context_indices]
            sort_order = np.argsort(hashes)
            backoff_weights = SortedTable(
                contexts, discount * successor_counts / context_totals
            )
            self._orders.insert(
                0,
                (
                    SortedTable(hashes[sort_order], discounted_probs[sort_order]),
                    backoff_weights,
                ),
            )
            # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
            _, first_indices, counts = np.unique(
                hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probs = np.full(len(ngrams), 1 / CODE_POINTS)
        for order, (discounted_probs, backoff_weights) in enumerate(self._orders, 1):
            backoff_probs = (
                backoff_weights.get(hash_rows(ngrams[:, -order:-1]), 1.0) * probs
            )
            probs = (
                discounted_probs.get(hash_rows(ngrams[:, -order:]), 0.0) + backoff_probs
            )
        return probs


def hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ column) * _HASH_MULTIPLIER
    return hashes


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
