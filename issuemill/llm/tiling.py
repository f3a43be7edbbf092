"""Greedy string tiling: Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
_FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_length`` tokens, selected longest first.

    Matches may occur in any order. Ties are broken by earliest position in the pattern, then in the text.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min_length, _FIRST_SEARCH_LENGTH)
    while True:
        heap = list(_maximal_matches(pattern, text, search_length))
        heapify(heap)
        while heap:
            neg_length, pattern_start, text_start = heappop(heap)
            runs = list(
                _unmarked_runs(
                    pattern[pattern_start : pattern_start - neg_length],
                    text[text_start : text_start - neg_length],
                )
            )
            if runs == [(0, -neg_length)]:
                tiles.append(Tile(pattern_start, text_start, -neg_length))
                pattern[pattern_start : pattern_start - neg_length] = text[
                    text_start : text_start - neg_length
                ] = [None] * -neg_length
                continue
            for offset, length in runs:
                if length >= search_length:
                    heappush(
                        heap, (-length, pattern_start + offset, text_start + offset)
                    )
        if (
            search_length == min_length
            or len(pattern) - pattern.count(None) < min_length
        ):
            return tiles
        search_length = max(min_length, search_length // 2)


def _rolling_hashes(
    tokens: list[int | None], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window with no marked tokens."""
    outgoing_weight = pow(_BASE, window_size, _MODULUS)
    window_hash = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (
                tokens[i - window_size] * outgoing_weight
                if run_length > window_size
                else 0
            )
        ) % _MODULUS
        if run_length >= window_size:
            yield i - window_size + 1, window_hash


def _maximal_matches(
    pattern: list, text: list, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for each unmarked match that cannot be extended at either end."""
    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(pattern_start)
    for text_start, window_hash in (
        _rolling_hashes(text, min_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if (
                pattern_start
                and text_start
                and pattern[pattern_start - 1] is not None
                and pattern[pattern_start - 1] == text[text_start - 1]
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while (
                length < max_length
                and pattern[pattern_start + length] is not None
                and pattern[pattern_start + length] == text[text_start + length]
            ):
                length += 1
            if length >= min_length:
                yield -length, pattern_start, text_start


def _unmarked_runs(left: list, right: list) -> Iterator[tuple[int, int]]:
    start = 0
    for is_marked, run in groupby(None in pair for pair in zip(left, right)):
        length = len(list(run))
        if not is_marked:
            yield start, length
        start += length
