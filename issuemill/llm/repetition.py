"""Quality filters for short and repetitive documents, using a word-level suffix array to detect repeats."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from issuemill.llm.frames import with_computed_columns, sanitize_text
from issuemill.llm.ragged import offsets_to_row_indices, row_sums
from issuemill.llm.suffix_array import maximal_repeats, incremental_coverage

SYMBOLS = b"#*$%&|<>"

# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_passage_words long,"
    " longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Quality filter thresholds. All lengths are in words.

    A passage is longer than a sentence, so a heading repeated as a footer does not count as one.
    """

    min_words: int = 50
    phrase_length: int = 3
    max_phrase_percent: int = 50
    passage_length: int = 20
    max_passage_percent: int = 20
    max_repeat_length: int = 200


def evaluate_quality(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add full-text quality metrics and pass/fail flags without a shuffle. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words`` and ``n_passage_words``: words covered by repeats of at least ``phrase_length`` and
      ``passage_length`` words, respectively. A repeat is a word sequence that occurs at least twice in the text,
      possibly overlapping, and every occurrence counts;
    * ``longest_repeat``: the length of the longest repeat;
    * ``base_failed``: the text is too short or exceeds the repeated phrase threshold;
    * ``kept``: the text passes the base checks and is within the passage and longest repeat thresholds.

    Values equal to a threshold pass. Null or empty text has all-zero metrics and fails. Duplicate rows are evaluated
    independently.
    """
    metrics_df = with_computed_columns(
        documents,
        sanitize_text(text_column),
        lambda texts: _compute_metrics(texts, rules),
        _METRICS_SCHEMA,
    )

    def exceeds_coverage(column: str, max_percent: int) -> Column:
        return 100 * col(column) > max_percent * col("n_words")

    base_failed = (col("n_words") < rules.min_words) | exceeds_coverage(
        "n_repeat_words", rules.max_phrase_percent
    )
    has_long_repeat = col("longest_repeat") > rules.max_repeat_length
    is_rejected = (
        base_failed
        | has_long_repeat
        | exceeds_coverage("n_passage_words", rules.max_passage_percent)
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": ~is_rejected})


def drop_low_quality(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema."""
    nested_df = documents.select(struct("*").alias("row"))
    return (
        evaluate_quality(nested_df, rules, f"row.{text_column}")
        .filter("kept")
        .select("row.*")
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> list:
    symbols, offsets = _encode_words(texts)
    starts, lengths = maximal_repeats(symbols)

    def count_covered_words(min_length: int) -> np.ndarray:
        mask = lengths >= min_length
        return row_sums(
            incremental_coverage(starts[mask], lengths[mask]),
            np.searchsorted(starts[mask], offsets),
        )

    longest_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeats,
        offsets_to_row_indices(np.searchsorted(starts, offsets)),
        lengths,
    )
    basic_counts = zip(
        *map(_compute_basic_counts, texts.cast(pa.large_binary()).to_pylist())
    )
    word_counts = np.diff(offsets) - 1
    return [
        word_counts,
        *basic_counts,
        count_covered_words(rules.phrase_length),
        count_covered_words(rules.passage_length),
        longest_repeats,
    ]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as integer IDs with a sentinel after each text, and return the IDs and text offsets.

    IDs are never shared between texts, so repeats cannot match across documents.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_ids = tokens.dictionary_encode().indices.to_numpy()[is_word]
    row_indices = offsets_to_row_indices(token_lists.offsets.to_numpy())[is_word]
    text_ids = np.arange(len(texts) + 1)
    offsets = np.searchsorted(row_indices, text_ids)
    return (
        np.insert((row_indices << 32) + word_ids + 1, offsets[1:], text_ids[:-1] << 32),
        offsets + text_ids,
    )


def _compute_basic_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    characters = text.translate(None, _NON_WORD_BYTES)
    return (
        len(characters),
        len(characters) - len(characters.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )
