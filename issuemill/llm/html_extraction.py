"""Extract the main text of a web page as its maximum-scoring span of tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009). If a
token is part of the article with probability p, a word scores -log(1 - p), which is positive, and a tag scores log(p),
which is negative. The probabilities are estimated per token kind from labelled pages and apply anywhere on a page.

The page's most reliable content zone only adds a bounded bonus: its tokens may score higher, and a span inside it
avoids a small boundary penalty. The whole page is scanned, so an article body outside the zone can still score highest.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, xxhash64

from issuemill.llm.frames import with_computed_columns, sanitize_text
from issuemill.llm.html_tokens import (
    BLOCK_TAGS,
    LINE_BREAK,
    LINK_WORDS,
    VOID_TAGS,
    Page,
    Token,
    parse_page,
)

_KNOWN_TAGS = (
    BLOCK_TAGS
    | VOID_TAGS
    | {
        "a",
        "b",
        "code",
        "em",
        "furniture",
        "i",
        "small",
        "span",
        "strong",
        "sub",
        "sup",
        "u",
    }
)
_ANY_LOCATION = "anywhere"
# Pseudocount: the prior carries the same weight as this many observed tokens.
_PRIOR_WEIGHT = 5
# A content zone can raise a token's probability to at most this value.
_ZONE_PROBABILITY = 0.98
# The penalty for crossing a zone boundary is the score of this many words beyond it, to exclude a line of fine print.
_BOUNDARY_PENALTY_WORDS = 15
_COUNTS_SCHEMA = "counts array<struct<kind: string, place: string, in_article: boolean, count: long>>"


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total token counts per (kind, location). Kinds and locations both come from fixed sets."""

    counts: dict[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, kind: str, location: str) -> float:
        probability = max(
            self._probability(kind, _ANY_LOCATION),
            min(self._probability(kind, location), _ZONE_PROBABILITY),
        )
        return log(probability) if kind.startswith("<") else -log(1 - probability)

    def _probability(self, kind: str, location: str) -> float:
        article_count, total = self.counts.get(
            (_normalize_kind(kind), location), (0, 0)
        )
        return (article_count + _PRIOR_WEIGHT * _prior_probability(kind, location)) / (
            total + _PRIOR_WEIGHT
        )


def fit_token_weights(
    pages_df: DataFrame,
    max_pages: int = 2000,
    label_column: str | None = None,
    html_column: str = "html",
) -> TokenWeights:
    """Fit token weights on up to ``max_pages`` distinct labelled pages, sampled by a hash of their HTML.

    ``label_column`` contains each page's known main text, whose first and last words delimit the article. If omitted,
    the page's ``article`` element is used as the label. Pages whose label is missing or cannot be located are skipped.
    """
    label = sanitize_text(label_column) if label_column else lit(None).cast("string")
    labelled_df = pages_df.select(
        sanitize_text(html_column).alias("html"), label.alias("label")
    )
    is_labelled = (
        col("label").rlike(r"(?U)\S")
        if label_column
        else col("html").rlike(r"<(?i)article[\s/>]")
    )
    labelled_df = labelled_df.filter(is_labelled).withColumn("hash", xxhash64("html"))
    sampled_hashes_df = (
        labelled_df.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    sample_df = labelled_df.join(
        broadcast(sampled_hashes_df), "hash", "left_semi"
    ).distinct()

    def count_batch_tokens(batch: pa.Array) -> list[list]:
        return [
            [
                _count_tokens(parse_page(html), label)
                for html, label in batch.to_pylist()
            ]
        ]

    totals_df = (
        with_computed_columns(
            sample_df, array("html", "label"), count_batch_tokens, _COUNTS_SCHEMA
        )
        .select(inline("counts"))
        .groupBy("kind", "place")
        .agg(F.sum(col("in_article").cast("long") * col("count")), F.sum("count"))
    )
    return TokenWeights(
        {
            (kind, location): (article_count, total)
            for kind, location, article_count, total in totals_df.collect()
        }
    )


def extract_main_text(
    pages_df: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the highest-scoring token span of each page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    A single ``br`` becomes a space and two end a block. Ties go to the first span. Null, empty and boilerplate-only
    pages produce an empty string. Duplicate rows are processed independently.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        get_weight = cache(weights.weight)

        def extract_page_text(page: Page) -> str:
            zone_type = next(iter(page.zones), None)
            locations = _get_token_locations(page, zone_type)
            scores = [
                get_weight(token.kind, location) * _size(token)
                for token, location in zip(page.tokens, locations)
            ]
            tokens = page.tokens
            if zone_type:
                tokens, scores = _add_boundary_penalties(
                    tokens, scores, page.zones[zone_type]
                )
            return _join_blocks(tokens[find_max_subarray(scores)])

        return [[extract_page_text(parse_page(html)) for html in batch.to_pylist()]]

    return with_computed_columns(
        pages_df, sanitize_text(html_column), extract_batch, "text string"
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_slice


def _add_boundary_penalties(
    tokens: list[Token], scores: list[float], zone: range
) -> tuple[list[Token], list[float]]:
    """Insert an empty token with a penalty score at each boundary of ``zone``.

    Each penalty is capped at half the zone's score, so a short title block is not cut off from the adjacent body.
    """
    max_penalty = max(0.0, sum(scores[zone.start : zone.stop]) / 2)

    def compute_penalty(outward_indices: Iterable[int]) -> float:
        gain, remaining = 0.0, _BOUNDARY_PENALTY_WORDS
        for i in outward_indices:
            if word_count := min(remaining, tokens[i].word_count):
                gain = gain + scores[i] * word_count / tokens[i].word_count
                remaining = remaining - word_count
        return min(gain, max_penalty)

    def insert_at_boundaries(values: list, before: object, after: object) -> list:
        return [
            *values[: zone.start],
            before,
            *values[zone.start : zone.stop],
            after,
            *values[zone.stop :],
        ]

    start_penalty = compute_penalty(reversed(range(zone.start)))
    end_penalty = compute_penalty(range(zone.stop, len(tokens)))
    return insert_at_boundaries(tokens, Token(""), Token("")), insert_at_boundaries(
        scores, -start_penalty, -end_penalty
    )


def _size(token: Token) -> int:
    return token.word_count if token.text else 1


def _normalize_kind(kind: str) -> str:
    """Map all heading levels to ``h1`` and all rare tags to ``<other>`` so that their counts are pooled."""
    kind = re.sub(r"\bh[2-6]\b", "h1", kind)
    return (
        "<other>"
        if kind.startswith("<") and kind.strip("</>") not in _KNOWN_TAGS
        else kind
    )


def _prior_probability(kind: str, location: str) -> float:
    if location != _ANY_LOCATION:
        return _ZONE_PROBABILITY
    if kind.startswith("<"):
        return 0.3 if kind.strip("</>") in BLOCK_TAGS - {"p"} else 0.8
    return 0.1 if kind == LINK_WORDS else 0.7


def _get_token_locations(page: Page, zone_type: str | None) -> list[str]:
    locations = [_ANY_LOCATION] * len(page.tokens)
    if zone := page.zones.get(zone_type):
        locations[zone.start : zone.stop] = [f"inside {zone_type}"] * len(zone)
    return locations


def _count_tokens(page: Page, label: str | None) -> list[tuple[str, str, bool, int]]:
    article_span = (
        page.zones.get("article")
        if label is None
        else _locate_main_text(page.tokens, label)
    )
    if not article_span:
        return []
    counts = Counter()
    # Boilerplate tags and links are negative examples for unmarked menus. Skip boilerplate prose, which is not
    # evidence against article text in the same kind of block.
    for token in page.furniture:
        if not token.text or token.kind == LINK_WORDS:
            counts[token.kind, _ANY_LOCATION, False] += _size(token)
    for i, token in enumerate(page.tokens):
        counts[token.kind, _ANY_LOCATION, i in article_span] += _size(token)
    for zone_type, zone in page.zones.items():
        # Skip the zone used as the label to avoid label leakage.
        if label is not None or zone_type != "article":
            for i in zone:
                counts[
                    page.tokens[i].kind, f"inside {zone_type}", i in article_span
                ] += _size(page.tokens[i])
    return [
        (_normalize_kind(kind), location, in_article, count)
        for (kind, location, in_article), count in counts.items()
    ]


def _locate_main_text(
    tokens: list[Token], main_text: str, probe_length: int = 60
) -> range | None:
    """Return the token range from the first match of the prefix of ``main_text`` to the last match of its suffix."""
    compact_texts = ["".join(token.text.split()) for token in tokens]
    page_text = "".join(compact_texts)
    target = "".join(main_text.split())
    prefix_start = page_text.find(target[:probe_length])
    suffix_start = page_text.rfind(target[-probe_length:])
    if not target or not 0 <= prefix_start <= suffix_start:
        return None
    token_ends = list(accumulate(map(len, compact_texts)))
    return range(
        sum(end <= prefix_start for end in token_ends),
        sum(end < suffix_start + len(target[-probe_length:]) for end in token_ends) + 1,
    )


def _join_blocks(tokens: list[Token]) -> str:
    blocks, after_break = [[]], False
    for token in tokens:
        if token.ends_block or (after_break and token.kind == LINE_BREAK):
            blocks.append([])
        blocks[-1].append(" " if token.kind == LINE_BREAK else token.text)
        after_break = token.kind == LINE_BREAK or (after_break and not token.word_count)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
