"""PII detection and redaction: generate candidate spans, score them with boosted trees, and filter by threshold."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, struct, xxhash64

from issuemill.llm.boosting import BoostedTrees, fit_sigmoid, fit_trees, sigmoid
from issuemill.llm.frames import (
    with_computed_columns,
    sanitize_text,
    unique_column_name,
)
from issuemill.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_certain_spans,
    features,
)

# Every span contains a match for this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = (
    r"[0-9@]|:[A-Fa-f]*:|[\[({ ](at|AT)[\])} ] ?[^ .]+(\.\S| ?[\[({ ](dot|DOT))"
)
_CANDIDATE_BATCH_SIZE = 4096
_FINDINGS_SCHEMA = "pii array<struct<kind: string, start: long, end: long, probability: double, certain: boolean>>"
_EXAMPLES_SCHEMA = (
    "examples array<struct<kind: string, features: array<double>, label: boolean>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float = 1.0
    certain: bool = True


@dataclass(frozen=True)
class PiiDetector:
    """Picklable detector holding the trees, their margin calibration, and a decision threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.trees.margins(feature_matrix) + self.intercept)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
        """Yield ``(index, text, findings)`` for each text with at least one finding."""
        matched_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        )
        texts_by_index = dict(
            zip(matched_indices.to_pylist(), texts.take(matched_indices).to_pylist())
        )
        candidates = (
            (i, span)
            for i, text in texts_by_index.items()
            for span in find_candidate_spans(text)
        )
        accepted = defaultdict(list)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            scores = self.probabilities(
                np.array(
                    [features(texts_by_index[i], span) for i, span in batch], float
                )
            )
            for (i, span), probability in zip(batch, scores.tolist()):
                if probability >= self.thresholds[span.kind]:
                    accepted[i].append(Finding(*span, probability, certain=False))
        for i, text in texts_by_index.items():
            if findings := _select_findings(
                [Finding(*span) for span in find_certain_spans(text)],
                accepted[i],
                len(text),
            ):
                yield i, text, findings


def fit_pii_detector(
    examples: DataFrame, max_candidates: int = 50_000, min_precision: float = 0.98
) -> PiiDetector:
    """Train on rows of ``text`` and ``spans`` (a list of ``kind``, ``start`` and ``end``; null is treated as empty).

    A candidate is positive if it exactly matches a labelled span. At most ``max_candidates`` are sampled by hash and
    collected. Candidates from a quarter of the texts are held out to calibrate the probabilities and to select, for
    each kind, the lowest threshold of at least 0.5 that reaches ``min_precision``. If no threshold does, only certain
    spans are reported for that kind.
    """

    def label_batch(rows: pa.Array) -> list[list]:
        return [
            [
                list(_label_candidates(row["text"], row["spans"] or []))
                for row in rows.to_pylist()
            ]
        ]

    labelled_df = examples.select(sanitize_text("text").alias("text"), "spans")
    table = (
        with_computed_columns(
            labelled_df, struct("text", "spans"), label_batch, _EXAMPLES_SCHEMA
        )
        .select(xxhash64("text").alias("hash"), inline("examples"))
        .orderBy("hash", "features", "label")
        .limit(max_candidates)
        .toArrow()
    )
    held_out, labels = table["hash"].to_numpy() % 4 == 0, table["label"].to_numpy()
    if min(len(set(labels[held_out])), len(set(labels[~held_out]))) < 2:
        raise ValueError(
            "The examples need both right and wrong candidates, enough to hold some out."
        )
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(len(labels), -1)
    )
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])

    margins, labels, kinds = (
        trees.margins(feature_matrix[held_out]),
        labels[held_out],
        table["kind"].to_numpy()[held_out],
    )
    slope, intercept = fit_sigmoid(margins, labels)
    scores = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def find_pii(
    documents: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Add a ``pii`` column with each full text's findings, ordered by ``PII_KINDS`` then position, without a shuffle.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``. Spans from
    ``find_certain_spans`` are marked ``certain`` and always included. Candidates that meet their threshold are added in
    descending order of probability (ties prefer the longer span, then the earlier one), unless they lie within certain
    spans or overlap a candidate already added. Null or empty texts get an empty list. Duplicate rows are scanned
    individually.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        findings_by_index = {i: findings for i, _, findings in detector.scan(texts)}
        return [[findings_by_index.get(i, []) for i in range(len(texts))]]

    return with_computed_columns(
        documents, sanitize_text(text_column), scan_batch, _FINDINGS_SCHEMA
    )


def redact_pii(
    documents: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Replace each ``find_pii`` finding in the text column with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping findings are merged into one placeholder named after the first. Texts without findings, including nulls,
    are unchanged. All rows and columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        redacted_by_index = {
            i: _redact_text(text, findings)
            for i, text, findings in detector.scan(texts)
        }
        return [[redacted_by_index.get(i) for i in range(len(texts))]]

    redacted_column = unique_column_name(documents, "redacted")
    annotated_df = with_computed_columns(
        documents, sanitize_text(text_column), redact_batch, f"{redacted_column} string"
    )
    return annotated_df.withColumn(
        text_column, coalesce(redacted_column, text_column)
    ).drop(redacted_column)


def _label_candidates(text: str, spans: list[dict]) -> Iterator[tuple]:
    true_spans = {
        Span(span["kind"], span["start"], span["end"]) for span in spans if span
    }
    return (
        (span.kind, list(map(float, features(text, span))), span in true_spans)
        for span in find_candidate_spans(text)
    )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.unique(np.r_[0.5, scores[scores > 0.5]]).tolist():
        accepted_labels = labels[scores >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return np.inf


def _select_findings(
    certain: list[Finding], accepted: list[Finding], text_length: int
) -> list[Finding]:
    selected = list(certain)
    merged_certain = _merge_overlapping_findings(certain)
    occupied_mask = bytearray(text_length)
    for finding in sorted(
        accepted,
        key=lambda finding: (
            -finding.probability,
            finding.start - finding.end,
            finding.start,
        ),
    ):
        index = bisect_right(merged_certain, finding.start, key=attrgetter("start"))
        if (not index or merged_certain[index - 1].end < finding.end) and not any(
            occupied_mask[finding.start : finding.end]
        ):
            occupied_mask[finding.start : finding.end] = b"\1" * (
                finding.end - finding.start
            )
            selected.append(finding)
    return sorted(
        selected,
        key=lambda finding: (PII_KINDS.index(finding.kind), finding.start, finding.end),
    )


def _merge_overlapping_findings(findings: Iterable[Finding]) -> list[Finding]:
    merged = []
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if merged and finding.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, finding.end))
        else:
            merged.append(finding)
    return merged


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for finding in _merge_overlapping_findings(findings):
        parts += [text[position : finding.start], f"[{finding.kind.upper()}]"]
        position = finding.end
    return "".join(parts) + text[position:]
