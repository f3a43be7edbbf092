import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np

from issuemill.llm.repetition import RepetitionRules, drop_low_quality, evaluate_quality
from issuemill.llm.suffix_array import suffix_array
from tests.comparison import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_passage_words",
)


def plain_measures(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]

    def count_repeated_ngram_words(n: int) -> int:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        return len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(n)
            }
        )

    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        count_repeated_ngram_words(3),
        count_repeated_ngram_words(20),
    )


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = Random(1)
    for _ in range(300):
        symbols = [*rng.choices(range(1, rng.randint(2, 4)), k=rng.randrange(70)), 0]
        suffixes = sorted(symbols[i:] for i in range(len(symbols)))
        order, lcp = suffix_array(np.array(symbols))
        assert [symbols[i:] for i in order] == suffixes
        assert lcp.tolist() == [
            len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
        ]


def test_metrics_match_reference_ngram_counts(spark, corpus_texts):
    rng = Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é<", "\n", "\r", " "], k=length))
        for length in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *corpus_texts]
    assert collect_by_doc_id(
        evaluate_quality(create_documents_df(spark, texts)), *METRIC_COLUMNS
    ) == list(map(plain_measures, texts))


def test_each_rule_rejects_just_past_its_threshold(spark):
    def make_repeated_text(repeat_length: int, total_words: int) -> str:
        return " ".join(
            [
                generate_text(1, repeat_length),
                *(f"w{i}" for i in range(total_words - 2 * repeat_length)),
                generate_text(1, repeat_length),
            ]
        )

    expected = {
        generate_text(2, 49): (True, False),
        generate_text(2, 50): (False, True),
        make_repeated_text(15, 60): (False, True),
        make_repeated_text(15, 59): (True, False),
        make_repeated_text(20, 200): (False, True),
        make_repeated_text(20, 199): (False, False),
        make_repeated_text(200, 5000): (False, True),
        make_repeated_text(201, 5000): (False, False),
        None: (True, False),
    }
    assert collect_by_doc_id(
        evaluate_quality(create_documents_df(spark, list(expected))),
        "base_failed",
        "kept",
    ) == list(expected.values())


def test_long_single_word_text_counts_as_fully_repeated(spark):
    quality_df = evaluate_quality(create_documents_df(spark, ["again " * 300_000]))
    assert collect_by_doc_id(
        quality_df, "n_repeat_words", "longest_repeat", "kept"
    ) == [(300_000, 299_999, False)]


def test_drop_low_quality_preserves_duplicate_rows_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, ["a b", "a b", "c d", "e", None], [1, 1, None, 3, 4]
        ),
        "kept",
        "n_words",
    )
    filtered_df = drop_low_quality(docs_df, RepetitionRules(min_words=2))
    assert filtered_df.columns == docs_df.columns
    assert tuples(filtered_df) == tuples(docs_df)[:3]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
