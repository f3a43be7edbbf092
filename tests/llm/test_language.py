from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from issuemill.llm import language
from issuemill.llm.kneser_ney import CODE_POINTS, CharacterModel, to_code_points
from issuemill.llm.language import fit_language_model, identify_language
from issuemill.llm.queries import corpus_table, document_languages
from tests.builders import make_dataframe
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka lo mi ne su ra ti vo",
    "bb": "sch ung ei ber ä ten ach ra",
    "cc": "да не ко ли 𐌰 мо",
}


def extract_ngrams(text: str, order: int) -> list[str]:
    words = ["^" * (order - 1) + word + "$" for word in text.split()]
    return [word[i : i + order] for word in words for i in range(len(word) - order + 1)]


def to_code_point_matrix(ngrams: list[str]) -> np.ndarray:
    return to_code_points("".join(ngrams)).reshape(len(ngrams), -1)


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / CODE_POINTS
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_text(i, 5 + i, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(100)
    ]
    return with_conflicting_columns(
        make_dataframe(
            spark,
            [*rows, *rows[:1] * 200, (None, "zzz"), ("dd", None), ("ee", "123")],
            EXAMPLES_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_probabilities_match_recursive_kneser_ney_and_sum_to_one():
    counts = Counter(extract_ngrams(generate_text(1, 80), 3))
    char_model = CharacterModel(
        to_code_point_matrix(list(counts)), np.array(list(counts.values()))
    )
    eval_ngrams = extract_ngrams(generate_text(2, 10) + " unseen", 3)
    assert char_model.probabilities(to_code_point_matrix(eval_ngrams)) == pytest.approx(
        [reference_probability(counts, ngram) for ngram in eval_ngrams]
    )
    continuations = np.column_stack(
        [
            np.tile(to_code_points("ka"), (CODE_POINTS, 1)),
            np.arange(CODE_POINTS, dtype="u4"),
        ]
    )
    assert char_model.probabilities(continuations).sum() == pytest.approx(1)


def test_batched_cross_entropy_matches_full_text_reference(spark, monkeypatch):
    monkeypatch.setattr(language, "_GRAMS_PER_STEP", 7)
    train_text = generate_text(1, 50, SYLLABLES["cc"])
    eval_text = generate_text(2, 9, SYLLABLES["cc"])
    fitted_model = fit_language_model(
        make_dataframe(
            spark, [("cc", train_text), ("bb", train_text)], EXAMPLES_SCHEMA
        ),
        order=3,
    )
    expected_entropy = -np.mean(
        np.log2(
            [
                reference_probability(Counter(extract_ngrams(train_text, 3)), ngram)
                for ngram in extract_ngrams(eval_text, 3)
            ]
        )
    )
    result_df = identify_language(
        create_documents_df(spark, [eval_text.upper().replace(" ", ", 1 ")]),
        fitted_model,
    )
    assert collect_by_doc_id(result_df, "lang_pred", "score", "cross_entropy") == [
        ("bb", 0.5, pytest.approx(expected_entropy, abs=1e-4))
    ]


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    known = [
        (lang, generate_text(1000 + i, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(40)
    ]
    unknown = [generate_text(i, 30, "wy cz th ough qu ka") for i in range(20)]
    df = create_documents_df(spark, [text for _, text in known] + unknown)
    predictions, scores, rejected = zip(
        *collect_by_doc_id(
            identify_language(df, model), "lang_pred", "score", "rejected"
        )
    )
    assert model.languages == list(SYLLABLES)
    assert (
        list(predictions[:120]) == [lang for lang, _ in known]
        and min(scores[:120]) > 0.99
    )
    assert sum(rejected[:120]) <= 8 and all(rejected[120:])


def test_handles_edge_case_texts(spark, model):
    mixed_text = (
        generate_text(1, 2000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 100_000, SYLLABLES["bb"])
    )
    df = with_conflicting_columns(
        create_documents_df(
            spark, [None, "", "12 ?! \u0301😀", "kalo" * 100_000, mixed_text]
        ),
        "score",
    )
    actual = collect_by_doc_id(
        identify_language(df, model), "lang_pred", "score", "cross_entropy", "rejected"
    )
    assert actual[:3] == [("und", 0.0, None, True)] * 3
    assert [row[0] for row in actual[3:]] == ["aa", "bb"]


def test_sample_respects_size_limit_and_includes_all_languages(examples):
    sample_df = language._sample_examples(
        examples.filter("lang <= 'cc'").select("lang", "text"), 30_000
    )
    sizes = [
        size
        for _, size in sample_df.groupBy("lang").agg(F.sum(length("text"))).collect()
    ]
    assert len(sizes) == 3 and all(8000 < size <= 10_000 for size in sizes)


def test_handles_empty_inputs(spark, model):
    assert identify_language(create_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(make_dataframe(spark, [], EXAMPLES_SCHEMA))
    assert collect_by_doc_id(
        identify_language(create_documents_df(spark, ["word"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labelled_df = corpus_table(spark, corpus_dir, "documents")
    labels = collect_by_doc_id(labelled_df, "lang")
    held_out_ids = [
        doc_id for doc_id in range(len(labels)) if crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_df = labelled_df.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "secret").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(
        document_languages(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert [doc_id for doc_id, row in enumerate(actual) if row[0]] == held_out_ids
    assert (
        np.mean([actual[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        >= 0.95
    )
