"""All addresses and numbers in these tests are synthetic and do not belong to real people."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from issuemill.llm.boosting import fit_sigmoid, fit_trees, sigmoid
from issuemill.llm.pii import find_pii, fit_pii_detector, redact_pii
from issuemill.llm.pii_candidates import find_certain_spans
from issuemill.llm.pii_examples import generate_synthetic_examples
from issuemill.llm.queries import personal_data
from tests.comparison import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_synthetic_examples(spark))


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value: str) -> int:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(reversed(extract_digits(value)))
            )
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def test_linear_time_search_matches_reference_regexes():
    rng, kinds = Random(1), set()
    fragments = [
        *"a@.+- (_é😀٣07",
        "b@c.d",
        "1.2.",
        "255.",
        "256",
        "0000",
        "4242",
        "4242 4242",
        "+1 ",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_certain_spans(text) == reference_pii_spans(text)
        kinds |= {span.kind for span in find_certain_spans(text)}
    assert len(kinds) == 4


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 100, (9000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 30) ^ (features[:, 1] > 60), 0.9, 0.1)
    labels = rng.random(len(features)) < true_probs
    trees = fit_trees(features[:3000], labels[:3000], tree_count=15, depth=3)
    slope, intercept = fit_sigmoid(
        trees.margins(features[3000:6000]), labels[3000:6000]
    )
    assert (
        np.abs(
            sigmoid(slope * trees.margins(features[6000:]) + intercept)
            - true_probs[6000:]
        ).mean()
        < 0.06
    )


def test_precision_and_recall_on_held_out_examples(spark, detector):
    rows = find_pii(
        generate_synthetic_examples(spark, 2000, seed=7).coalesce(2), detector
    ).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted = {(i, *span[:3]) for i, row in enumerate(rows) for span in row.pii}
    certain = {
        (i, *span[:3]) for i, row in enumerate(rows) for span in row.pii if span.certain
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))
    assert len(certain & expected) < 0.3 * len(expected)


def test_redaction_depends_on_format_and_context(spark, detector):
    expected_redactions = {
        "😀 Mail jo.doe@mail.example, or jo [at] mail [dot] org.": "😀 Mail [EMAIL], or [EMAIL].",
        "Ask josé.12@mail.example now": "Ask [EMAIL] now",
        "Seen at 192.0.2.17 and 2001:db8::8a2e:370 today": "Seen at [IP] and [IP] today",
        "Dial (415) 555-0132 or +44 20 7946 0958.": "Dial [PHONE] or [PHONE].",
        "My phone is 4155550132 these days": "My phone is [PHONE] these days",
        "Used 4111 1111 1111 1111 12 times": "Used [CARD] 12 times",
        "Wire it to DE89 3704 0044 0532 0130 00 soon": "Wire it to [IBAN] soon",
        "Their SSN: 219-29-9999.": "Their SSN: [NATIONAL_ID].",
        "root@192.0.2.17 wrote": "[EMAIL] wrote",
    }
    non_pii_texts = [
        "My order is 4155550132 these days",
        "On 2024-03-15 at 10:30:45 it rose from 1 250 000 to 3.14159265.",
        "ISBN 978-3-16-148410-0, version 2.0, std::vector, 1914-1918, look at this.",
        "The number 8725828797960379 fails its check.",
        "1" * 100_000 + " " + "a." * 100_000 + "@",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*expected_redactions, *non_pii_texts]), "pii"
    )
    redacted_df = redact_pii(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    assert collect_by_doc_id(redacted_df, "text") == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_query_reports_rule_and_model_spans_as_code_point_offsets(spark, tmp_path):
    text = "😀 +1 415 555 0132, (415) 555-0133, " + "filler " * 50_000 + "a@b.example"
    create_documents_df(spark, [text, text, None], [1, 1, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    certain_spans = "email:350035:350046,phone:2:17"
    assert tuples(personal_data(spark, str(tmp_path))) == [
        (None, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
        *[
            (
                1,
                1,
                0,
                0,
                1,
                sha256(certain_spans.encode()).hexdigest(),
                f"{certain_spans},phone:19:33",
            )
        ]
        * 2,
    ]


def test_empty_input_returns_no_rows_and_fails_training(spark, detector):
    assert find_pii(create_documents_df(spark, []), detector).collect() == []
    with pytest.raises(ValueError, match="right and wrong"):
        fit_pii_detector(generate_synthetic_examples(spark, 0))
