"""Language identification: predict the language whose character model has the lowest per-character cross-entropy.

The models predict each letter and the end of every lowercased word from the preceding letters in that word. Digits,
punctuation and whitespace are ignored.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    split,
    transform,
    when,
    xxhash64,
)

from issuemill.llm.chunks import ChunkCache
from issuemill.llm.frames import with_computed_columns, sanitize_text
from issuemill.llm.kneser_ney import CharacterModel, to_code_points, hash_rows
from issuemill.llm.ragged import lengths_to_offsets, row_sums
from issuemill.sources.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_WORD = r"\p{L}[\p{L}\p{M}]*"
_WORD_START, _WORD_END = "^", "$"
# Costs are summed in fixed point at this resolution, so a text's result does not depend on the rest of its batch.
_BIT_RESOLUTION = 2**-16
_GRAMS_PER_STEP = 1 << 18
# Each text counts as at least this many characters of the sample budget, which also bounds the sample's row count.
_MIN_SAMPLE_CHARS = 100
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 10
# Below roughly this many characters, sampling noise affects a text's cross-entropy more than its topic does.
_SHORT_TEXT_CHARS = 200


@dataclass(frozen=True)
class LanguageModel:
    """Picklable model parameters. ``typical`` is each language's median cross-entropy on held-out text."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    typical: np.ndarray
    sharpness: float = 1.0
    max_excess: float = np.inf


def fit_language_model(
    examples: DataFrame,
    order: int = 5,
    max_training_chars: int = 8_000_000,
    false_rejection_rate: float = 0.01,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit one model per label on a sample of whole, distinct texts. Rows without a label or a letter are ignored.

    ``max_training_chars`` is split equally among the languages and bounds both the collected data and the model size.
    Texts are sampled by hash; a text longer than its language's budget is never sampled. A fifth of the sample is
    initially held out to calibrate the scores and to set a threshold that rejects about ``false_rejection_rate`` of the
    texts in known languages. With too few held-out texts, no rejection threshold is set.
    """
    labelled_df = examples.select(
        col(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    with staged(
        examples.sparkSession, _sample_examples(valid_df, max_training_chars)
    ) as sample_df:
        counts = _count_ngrams(sample_df, order).toArrow()
        languages = sorted(counts["lang"].unique().to_pylist())

        def build_model(count_column: str) -> LanguageModel:
            tables = (
                counts.filter(pc.field("lang") == language) for language in languages
            )
            models = [
                CharacterModel(
                    to_code_points("".join(table["gram"].to_pylist())).reshape(
                        -1, order
                    ),
                    table[count_column].to_numpy(),
                )
                for table in tables
            ]
            return LanguageModel(languages, models, order, np.zeros(len(languages)))

        calibrated = _calibrate(
            build_model("without_held_out"),
            sample_df.filter("held_out"),
            false_rejection_rate,
        )
    return replace(calibrated, models=build_model("overall").models)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text, without a shuffle.

    ``lang_pred`` is the predicted language (ties are broken by name), ``score`` is its calibrated probability among the
    known languages, and ``cross_entropy`` is in bits per character. ``rejected`` marks texts whose cross-entropy is
    unusually high even for that language, which suggests an unknown one. If a text is null or has no letters, or the
    model has no languages, the result is a rejected ``und`` with score 0 and null cross-entropy. Identical texts get
    identical results.
    """
    scorer = _CrossEntropyScorer(model)
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list:
        if not model.languages:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        char_counts, entropies = scorer(texts)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_empty = char_counts == 0
        return [
            labels.take(np.where(is_empty, len(model.languages), best_index)),
            np.where(
                is_empty,
                0.0,
                _compute_posteriors(entropies, char_counts, model.sharpness).max(
                    axis=1
                ),
            ),
            pa.array(min_entropy, mask=is_empty),
            is_empty
            | (
                _compute_excess_entropy(
                    min_entropy, model.typical[best_index], char_counts
                )
                > model.max_excess
            ),
        ]

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_computed_columns(
        documents, sanitize_text(text_column), predict_batch, schema
    )


def _sample_examples(examples: DataFrame, max_chars: int) -> DataFrame:
    """Hash texts into strata of geometrically decreasing size and select those that fit each language's budget."""
    hashed_df = examples.withColumns(
        {"hash": xxhash64("text"), "chars": length("text")}
    ).withColumn(
        "stratum", floor(16 * log2(shiftrightunsigned("hash", 1).cast("double") + 1))
    )
    strata = (
        hashed_df.drop("text")
        .distinct()
        .groupBy("lang", "stratum")
        .agg(F.sum(greatest("chars", lit(_MIN_SAMPLE_CHARS))).alias("chars"))
        .orderBy("stratum")
        .limit((MAX_LANGUAGES + 1) * 16 * 64)
        .collect()
    )
    languages = {row.lang for row in strata}
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    remaining_chars = {language: max_chars // len(languages) for language in languages}
    selected_strata = []
    for language, stratum, chars in strata:
        if chars <= remaining_chars[language]:
            remaining_chars[language] -= chars
            selected_strata.append({"lang": language, "stratum": stratum})
    table = pa.Table.from_pylist(
        selected_strata, pa.schema({"lang": pa.string(), "stratum": pa.int64()})
    )
    sample_df = hashed_df.join(
        broadcast(examples.sparkSession.createDataFrame(table)),
        ["lang", "stratum"],
        "left_semi",
    )
    return sample_df.select(
        "lang", "text", (col("hash") % _CALIBRATION_FOLDS == 0).alias("held_out")
    ).distinct()


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    word = explode(regexp_extract_all(lower("text"), lit(_WORD), 0)).alias("word")
    word_counts_df = (
        sample_df.select("lang", "held_out", word)
        .groupBy("lang", "held_out", "word")
        .count()
    )
    padded = split(concat(lit(_WORD_START * (order - 1)), "word", lit(_WORD_END)), "")
    ngrams = transform(
        sequence(lit(1), length("word") + 1),
        lambda start: F.slice("characters", start, order),
    )
    return (
        word_counts_df.withColumn("characters", padded)
        .select("lang", "held_out", "count", explode(ngrams).alias("gram"))
        .groupBy("lang", array_join("gram", "").alias("gram"))
        .agg(
            F.sum("count").alias("overall"),
            F.sum(when(col("held_out"), 0).otherwise(col("count"))).alias(
                "without_held_out"
            ),
        )
    )


def _calibrate(
    model: LanguageModel, held_out_df: DataFrame, false_rejection_rate: float
) -> LanguageModel:
    scorer = _CrossEntropyScorer(model)

    def score_batch(texts: pa.Array) -> list:
        return [values.tolist() for values in scorer(texts)]

    scored_df = with_computed_columns(
        held_out_df, col("text"), score_batch, "size long, entropies array<double>"
    )
    rows = sorted(
        row
        for row in scored_df.select("lang", "size", "entropies").collect()
        if row.size
    )
    if len(rows) < _MIN_CALIBRATION_TEXTS:
        return model
    labels = np.array([model.languages.index(row.lang) for row in rows])
    char_counts = np.array([row.size for row in rows])
    entropies = np.array([row.entropies for row in rows])
    label_entropies = entropies[np.arange(len(rows)), labels]

    def log_loss(sharpness: float) -> float:
        # The probability floor accounts for label noise, which would otherwise flatten every score.
        return -np.log(
            _compute_posteriors(entropies, char_counts, sharpness)[
                np.arange(len(rows)), labels
            ]
            + 1 / len(rows)
        ).sum()

    typical = np.array(
        [
            np.median(label_entropies[labels == i] if i in labels else label_entropies)
            for i in range(len(model.languages))
        ]
    )
    return replace(
        model,
        typical=typical,
        # A log-normal prior keeps the sharpness finite when every held-out text is classified correctly.
        sharpness=min(
            np.geomspace(0.05, 20, 61),
            key=lambda value: log_loss(value) + np.log(value) ** 2,
        ),
        max_excess=np.quantile(
            _compute_excess_entropy(label_entropies, typical[labels], char_counts),
            1 - false_rejection_rate,
            method="higher",
        ),
    )


def _compute_posteriors(
    entropies: np.ndarray, char_counts: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return language posteriors. Characters are correlated, so evidence scales with the square root of their count."""
    odds = np.exp(
        -sharpness
        * np.sqrt(char_counts)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _compute_excess_entropy(
    entropy: np.ndarray, typical: np.ndarray, char_counts: np.ndarray
) -> np.ndarray:
    return (entropy - typical) * np.sqrt(
        char_counts / (char_counts + _SHORT_TEXT_CHARS)
    )


class _CrossEntropyScorer:
    """Computes each text's number of predicted characters and its bits per character under each language."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._word = regex.compile(_WORD)
        self._memo = ChunkCache(self._costs, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        costs, chunk_indices, offsets = self._memo.distinct(
            texts, 1 + len(self._model.models)
        )
        char_counts, *bits = (
            row_sums(column[chunk_indices], offsets) for column in costs.T.copy()
        )
        return (
            char_counts,
            np.column_stack(bits)
            * _BIT_RESOLUTION
            / np.maximum(char_counts, 1)[:, None],
        )

    def _costs(self, chunks: list[str]) -> list[bytes]:
        order = self._model.order
        prefix = _WORD_START * (order - 1)
        padded = [
            "".join(
                prefix + word + _WORD_END for word in self._word.findall(chunk.lower())
            )
            for chunk in chunks
        ]
        code_points = to_code_points("".join(padded) + _WORD_START * order)
        target_positions = np.flatnonzero(code_points != ord(_WORD_START))
        offsets = np.searchsorted(
            target_positions, lengths_to_offsets(list(map(len, padded)))
        )
        costs = np.zeros((len(chunks), 1 + len(self._model.models)), np.int64)
        costs[:, 0] = np.diff(offsets)
        for start in range(0, len(target_positions), _GRAMS_PER_STEP):
            ngrams = sliding_window_view(code_points, order)[
                target_positions[start : start + _GRAMS_PER_STEP] - (order - 1)
            ]
            _, unique_indices, inverse_indices = np.unique(
                hash_rows(ngrams), return_index=True, return_inverse=True
            )
            batch_offsets = (offsets - start).clip(0, len(ngrams))
            for column, model in enumerate(self._model.models, 1):
                bits = np.rint(
                    -np.log2(model.probabilities(ngrams[unique_indices]))
                    / _BIT_RESOLUTION
                ).astype(np.int64)
                costs[:, column] += row_sums(bits[inverse_indices], batch_offsets)
        return [row.tobytes() for row in costs]
