"""Detect documents that contain benchmark items, even with sentences reordered or some words changed.

A seed is a word n-gram of the minimum tile length. A single pass over the corpus reduces each document to an excerpt:
the words covered by seeds that pass a Bloom filter built from the benchmark. Every tile consists of shared seeds, so
tiling the excerpt is equivalent to tiling the full text. An exact join on the seeds then yields the candidate pairs.
Only the size-bounded filter is broadcast; saturating it makes the excerpts longer but does not change the results.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    md5,
    row_number,
    size,
    struct,
    unhex,
)
from xxhash import xxh64_digest

from issuemill.llm import bloom
from issuemill.llm.chunks import ChunkCache
from issuemill.llm.frames import with_computed_columns, document_key, sanitize_text
from issuemill.llm.ragged import to_list_array
from issuemill.llm.tiling import greedy_tiles
from issuemill.operators.combine import lookup_join
from issuemill.sources.scratch import materialize, materialize_with_metrics

MAX_FILTER_WORDS = 1 << 22
# Seeds that occur more often than this in the benchmark are treated as common phrases (hot join keys).
WIDESPREAD_SEED_COUNT = 8

# A word is a run of letters and digits, or one character of a script that is written without spaces.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_WORD = regex.compile(
    rf"(?V1)[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+"
)
_GAP_SENTINEL = 0
_HASH_MULTIPLIER = 0x5851F42D4C957F2D
_SEED_SCHEMA = "words array<long>, seeds array<long>"


@dataclass(frozen=True)
class TilingRules:
    """Thresholds that determine whether a document matches a benchmark item.

    A document matches if tiles of ``min_tile_words`` or more cover at least ``min_coverage`` of the item's words.
    Covering ``enough_words`` words also matches, which catches one paragraph copied from a long reading passage. A
    single tile of at least ``verbatim_words`` matches regardless of coverage.
    """

    min_tile_words: int = 4
    min_coverage: float = 0.5
    enough_words: int = 50
    verbatim_words: int = 13

    def __post_init__(self):
        if (
            min(self.min_tile_words, self.enough_words, self.verbatim_words) < 1
            or not 0 < self.min_coverage <= 1
        ):
            raise ValueError(
                "Numbers of words must be positive, and the coverage above 0 and at most 1."
            )

    def are_met(
        self, covered_words: Column, longest_tile: Column, item_words: Column
    ) -> Column:
        is_covered = (covered_words / item_words >= self.min_coverage) | (
            covered_words >= self.enough_words
        )
        return is_covered | (longest_tile >= self.verbatim_words)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: TilingRules = TilingRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag, and the number of matching benchmark items (``n_items``).

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. The output columns ``item_id``, ``coverage``,
    ``n_tiles`` and ``longest_tile`` describe the match with the highest coverage, with ties broken by smallest id. For
    clean documents, ``item_id`` is null and the metrics are zero.

    Matching ignores case, punctuation and whitespace. Null or empty texts are clean, and items shorter than a tile
    never match. Duplicate documents each get an output row, duplicate items count once, and null is a valid id. Other
    columns are ignored.
    """
    keys_df, matches_df = _match_benchmark_items(
        documents_df, benchmark_df, rules, id_column, text_column
    )
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "n_tiles", "longest_tile")
    )
    summary_df = matches_df.groupBy("key").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    result_df = lookup_join(keys_df, summary_df, "key").select(
        col("key.id").alias(id_column),
        col("best").isNotNull().alias("contaminated"),
        "n_items",
        *(
            f"best.{name}"
            for name in ("item_id", "coverage", "n_tiles", "longest_tile")
        ),
    )
    return result_df.fillna(0, ["n_items", "coverage", "n_tiles", "longest_tile"])


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: TilingRules = TilingRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_contamination`` reports as clean, preserving the input columns.

    A Bloom filter lets nearly all clean rows bypass the anti join, which avoids shuffling their texts.
    """
    _, matches_df = _match_benchmark_items(
        documents_df, benchmark_df, rules, id_column, text_column
    )
    flagged_df, flagged_count = materialize_with_metrics(
        matches_df.select("key").distinct(), count("*")
    )
    keyed_df = documents_df.select(
        document_key(id_column, text_column).alias("key"), struct("*").alias("row")
    )
    clean_df, candidates_df = bloom.split_by_bloom_filter(
        keyed_df, flagged_df, flagged_count
    )
    return clean_df.unionByName(
        candidates_df.join(flagged_df, "key", "left_anti")
    ).select("row.*")


def _match_benchmark_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: TilingRules,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key`` of every input row, and one row per matching (key, item) pair."""
    items_df = benchmark_df.select(
        document_key("item_id", "text").alias("item"),
        sanitize_text("text").alias("text"),
    ).distinct()
    items_df = with_computed_columns(
        items_df, col("text"), _SeedHasher(rules.min_tile_words), _SEED_SCHEMA
    ).drop("text")
    items_df, seed_count = materialize_with_metrics(items_df, F.sum(size("seeds")))
    item_seeds_df = items_df.select(
        "item", size("words").alias("size"), explode("seeds").alias("seed")
    )

    filter_words = min(MAX_FILTER_WORDS, 1 << (8 * (seed_count or 0)).bit_length())
    hasher = _SeedHasher(
        rules.min_tile_words,
        bloom.collect_filter(item_seeds_df, col("seed"), filter_words),
    )
    keyed_df = documents_df.select(
        document_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    hashed_df = materialize(
        with_computed_columns(keyed_df, col("text"), hasher, _SEED_SCHEMA).drop("text")
    )

    # Duplicates and documents that quote the same passage share an excerpt, so it is joined and tiled only once.
    candidates_df = hashed_df.filter(size("seeds") > 0).withColumn(
        "excerpt", unhex(md5(col("words").cast("string")))
    )
    excerpts_df = materialize(
        candidates_df.select("excerpt", "words", "seeds").distinct()
    )
    pairs_df = _find_candidate_pairs(excerpts_df, item_seeds_df, rules)
    pairs_df = pairs_df.join(
        items_df.select("item", col("words").alias("pattern")), "item"
    )
    tiled_df = with_computed_columns(
        pairs_df.join(excerpts_df.select("excerpt", "words"), "excerpt"),
        array("pattern", "words"),
        lambda pairs: _compute_tiling(pairs, rules.min_tile_words),
        "covered long, n_tiles long, longest_tile long",
    )
    covered_words = col("covered")
    item_words = col("size")
    matches_df = tiled_df.filter(
        rules.are_met(covered_words, col("longest_tile"), item_words)
    ).select(
        "excerpt",
        col("item.id").alias("item_id"),
        (covered_words / item_words).alias("coverage"),
        "n_tiles",
        "longest_tile",
    )
    return hashed_df.select("key"), lookup_join(
        candidates_df.select("key", "excerpt").distinct(),
        matches_df,
        "excerpt",
        "inner",
    )


def _find_candidate_pairs(
    excerpts_df: DataFrame, item_seeds_df: DataFrame, rules: TilingRules
) -> DataFrame:
    """Return the (``excerpt``, ``item``) pairs whose shared seeds could cover enough words to meet the rules.

    Joining on a common phrase would produce the cross product of the excerpts and items that contain it. Each item's
    most frequent seeds are therefore excluded from the join and assumed to be shared. The excluded seeds alone are
    never enough to meet the rules, so no pair is missed.
    """

    def can_meet_rules(seed_count: Column) -> Column:
        # Upper bounds: coverage is highest when no seeds overlap, and each extra seed extends a tile by one word.
        return rules.are_met(
            seed_count * rules.min_tile_words,
            seed_count + rules.min_tile_words - 1,
            col("size"),
        )

    frequent_seeds_df = (
        item_seeds_df.groupBy("seed")
        .count()
        .filter(col("count") > WIDESPREAD_SEED_COUNT)
    )
    item_window = Window.partitionBy("item")
    is_excluded = col("count").isNotNull() & ~can_meet_rules(
        row_number().over(item_window.orderBy(desc("count"), "seed"))
    )
    probe_seeds_df = (
        lookup_join(item_seeds_df, frequent_seeds_df, "seed")
        .withColumn("is_waived", is_excluded)
        .withColumn("waived", count_if("is_waived").over(item_window))
        .filter("not is_waived")
    )
    shared_seeds_df = excerpts_df.select(
        "excerpt", explode(array_distinct("seeds")).alias("seed")
    ).join(probe_seeds_df, "seed")
    return (
        shared_seeds_df.groupBy("excerpt", "item", "size", "waived")
        .count()
        .filter(can_meet_rules(col("count") + col("waived")))
    )


class _SeedHasher:
    """Computes word and seed hashes per text, keeping only seeds that pass the optional Bloom filter and their words."""

    def __init__(self, seed_words: int, bloom_filter: np.ndarray | None = None):
        self._width = seed_words
        self._filter = bloom_filter
        self._memo = ChunkCache(lambda chunks: list(map(_hash_words, chunks)), "<i8")

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        word_hashes, offsets = self._memo.concatenated(texts)
        seed_hashes = np.zeros(max(0, len(word_hashes) - self._width + 1), np.int64)
        for shift in range(self._width):
            seed_hashes = (
                seed_hashes * _HASH_MULTIPLIER
                + word_hashes[shift : shift + len(seed_hashes)]
            )
        starts = (
            np.arange(len(seed_hashes))
            if self._filter is None
            else bloom.probe_filter(self._filter, seed_hashes)
        )
        starts = starts[
            starts + self._width <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        word_indices = np.unique(starts[:, None] + np.arange(self._width))
        text_indices = np.searchsorted(offsets, word_indices, "right") - 1
        gaps = (
            np.flatnonzero((np.diff(word_indices) > 1) & (np.diff(text_indices) == 0))
            + 1
        )
        excerpt_offsets = np.searchsorted(
            np.insert(text_indices, gaps, text_indices[gaps]), np.arange(len(offsets))
        )
        excerpts = to_list_array(
            np.insert(word_hashes[word_indices], gaps, _GAP_SENTINEL), excerpt_offsets
        )
        return [
            excerpts,
            to_list_array(seed_hashes[starts], np.searchsorted(starts, offsets)),
        ]


def _hash_words(chunk: str) -> bytes:
    words = _WORD.findall(unicodedata.normalize("NFKC", chunk).casefold())
    return b"".join(xxh64_digest(word.encode()) for word in words)


def _compute_tiling(pairs: pa.Array, min_length: int) -> list[tuple]:
    def compute_tile_stats(pattern: list[int], text: list[int]) -> tuple[int, int, int]:
        lengths = [tile.length for tile in greedy_tiles(pattern, text, min_length)]
        return sum(lengths), len(lengths), max(lengths, default=0)

    return list(zip(*(compute_tile_stats(*pair) for pair in pairs.to_pylist())))
