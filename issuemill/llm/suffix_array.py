"""Suffix array construction and repeat detection for batches of short sequences."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length between each suffix and the next.

    The last symbol must be unique. Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007):
    each pass sorts only the suffixes that are still tied. In typical prose, few ties remain after two passes.
    """
    size = len(symbols)
    suffixes = np.argsort(symbols)
    tied_indices = np.arange(size)
    keys = symbols[suffixes]
    ranks, rank_levels = np.empty(size, np.int32), []
    while True:
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[suffixes[tied_indices]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied_indices, 0)
        )
        tied_indices = tied_indices[~(is_group_start[:-1] & is_group_start[1:])]
        if not len(tied_indices):
            return suffixes, _common_prefix_lengths(suffixes, rank_levels)
        starts = suffixes[tied_indices]
        keys = (
            ranks[starts].astype(np.int64) * size
            + ranks[starts + (1 << len(rank_levels))]
        )
        rank_levels.append(ranks.copy())
        sort_order = np.argsort(keys, kind="stable")
        suffixes[tied_indices], keys = starts[sort_order], keys[sort_order]


def _common_prefix_lengths(
    suffixes: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP array by binary lifting. Suffixes with equal ranks at level k share their first 2^k symbols."""
    lengths = np.zeros(len(suffixes) - 1, np.int64)
    if rank_levels:
        match_indices = np.flatnonzero(np.diff(rank_levels[0][suffixes]) == 0)
        left = suffixes[match_indices]
        right = suffixes[match_indices + 1]
        for level in reversed(range(len(rank_levels))):
            step = (rank_levels[level][left] == rank_levels[level][right]) * (
                1 << level
            )
            left, right = left + step, right + step
        lengths[match_indices] = left - suffixes[match_indices]
    return lengths


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer one, sorted by both start and end.

    The innermost LCP interval around a suffix has the larger of its two adjacent LCP values. This is the length of
    the longest repeat starting there, so the repeat is right-maximal. It is also left-maximal unless the repeat
    starting one position earlier is longer.
    """
    suffixes, lcp = suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffixes] = np.maximum(np.r_[0, lcp], np.r_[lcp, 0])
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.r_[0, repeat_lengths[:-1]] <= repeat_lengths)
    )
    return starts, repeat_lengths[starts]


def incremental_coverage(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the positions in each span not covered by earlier spans. Spans must be sorted by both start and end."""
    ends = starts + lengths
    return np.minimum(lengths, np.diff(ends, prepend=0))
