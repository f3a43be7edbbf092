from random import Random

import pytest

from issuemill.llm import decontamination
from issuemill.llm.decontamination import (
    TilingRules,
    drop_contaminated,
    find_contamination,
)
from issuemill.llm.tiling import greedy_tiles
from tests.comparison import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_greedy_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                for left, right in zip(pattern[pattern_start:], text[text_start:]):
                    if left is None or left != right:
                        break
                    length += 1
                best = (pattern_start, text_start, length) if length > best[2] else best
        pattern_start, text_start, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def create_benchmark_df(
    spark, texts: list[str | None], ids: list[int | None] | None = None
):
    return with_conflicting_columns(
        create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")
    )


def test_hashed_tiling_matches_brute_force():
    rng = Random(1)
    for _ in range(250):
        pattern = rng.choices(
            [-(2**63), 1, 2**62][: rng.randint(1, 3)], k=rng.randrange(45)
        )
        text = [
            token
            for _ in range(3)
            for token in pattern[rng.randrange(20) : rng.randrange(45)]
        ]
        min_length = rng.choice([1, 3, 4, 20])
        assert greedy_tiles(pattern, text, min_length) == reference_greedy_tiling(
            pattern, text, min_length
        )


@pytest.mark.parametrize("filter_words, widespread_from", [(1, 100), (1 << 22, 0)])
def test_seed_join_matches_all_pairs_tiling(
    spark, monkeypatch, filter_words, widespread_from
):
    monkeypatch.setattr(decontamination, "WIDESPREAD_SEED_COUNT", widespread_from)
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = Random(2)
    items = [rng.choices("abcd", k=rng.randint(2, 14)) for _ in range(10)]
    texts = [rng.choices("abcde", k=rng.randrange(60)) for _ in range(120)]
    expected = []
    for text in texts:
        coverages = [
            sum(tile[2] for tile in reference_greedy_tiling(item, text, 3)) / len(item)
            for item in items
        ]
        count = sum(coverage >= 0.6 for coverage in coverages)
        expected.append(
            (count, coverages.index(max(coverages)), max(coverages))
            if count
            else (0, None, 0.0)
        )
    assert 20 < sum(count > 0 for count, *_ in expected) < 100
    df = create_documents_df(spark, list(map(" ".join, texts)))
    benchmark_df = create_benchmark_df(spark, list(map(" ".join, items)))
    assert (
        collect_by_doc_id(
            find_contamination(df, benchmark_df, TilingRules(3, 0.6)),
            "n_items",
            "item_id",
            "coverage",
        )
        == expected
    )


def test_detects_reordered_reformatted_and_edited_passages(spark):
    words = generate_text(1, 40).split()
    sentences = [" ".join(words[i : i + 10]) + "." for i in range(0, 40, 10)]
    cases = {
        f"{generate_text(2, 100_000)} {' '.join(sentences)}": (True, 1.0, 1),
        " so then ".join(reversed(sentences)): (True, 1.0, 4),
        "!! |\n".join(words).upper(): (True, 1.0, 1),
        " ".join("edit" if i % 10 == 9 else word for i, word in enumerate(words)): (
            True,
            0.9,
            4,
        ),
        " ".join(words[:20]): (True, 0.5, 1),
        " ".join(words[:19] * 3): (True, 0.475, 1),
        " ".join([*words[:10], "and", *words[10:20]]): (True, 0.5, 2),
        " ".join([*words[:10], "and", *words[10:19]] * 3): (False, 0.0, 0),
        " ".join(reversed(words)): (False, 0.0, 0),
    } | dict.fromkeys(EDGE_CASE_TEXTS, (False, 0.0, 0))
    result_df = find_contamination(
        create_documents_df(spark, list(cases)),
        create_benchmark_df(spark, [" ".join(sentences), None, "", "one"]),
    )
    assert collect_by_doc_id(result_df, "contaminated", "coverage", "n_tiles") == list(
        cases.values()
    )


def test_detects_paragraph_of_long_item_when_all_seeds_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WIDESPREAD_SEED_COUNT", 0)
    words = generate_text(1, 500).split()
    cases = {
        " ".join(words[200:250]): (True, 0.1, 1),
        " ".join([*words[400:425], "and", *words[100:125]]): (True, 0.1, 2),
        " ".join(words[200:249]): (True, 0.098, 1),
        " and ".join(" ".join(words[i : i + 10]) for i in range(200, 250, 10)): (
            True,
            0.1,
            5,
        ),
        " and ".join(" ".join(words[i : i + 7]) for i in range(200, 249, 7)): (
            False,
            0.0,
            0,
        ),
    }
    result_df = find_contamination(
        create_documents_df(spark, list(cases)),
        create_benchmark_df(spark, [" ".join(words)]),
    )
    assert collect_by_doc_id(result_df, "contaminated", "coverage", "n_tiles") == list(
        cases.values()
    )


@pytest.mark.parametrize("widespread_from", [100, 0])
def test_detects_single_13_gram_overlap(spark, monkeypatch, widespread_from):
    monkeypatch.setattr(decontamination, "WIDESPREAD_SEED_COUNT", widespread_from)
    words = generate_text(1, 59).split()
    spans = [words[10:39], words[:13], words[-13:], words[20:32]]
    df = create_documents_df(
        spark, [" ".join(["before", *span, "after"]) for span in spans]
    )
    benchmark_df = create_benchmark_df(spark, [" ".join(words)])
    actual = collect_by_doc_id(
        find_contamination(df, benchmark_df), "contaminated", "coverage", "longest_tile"
    )
    assert actual == [
        (True, 29 / 59, 29),
        (True, 13 / 59, 13),
        (True, 13 / 59, 13),
        (False, 0.0, 0),
    ]
    assert tuples(drop_contaminated(df, benchmark_df), "doc_id") == [(3,)]


def test_checks_rows_with_null_or_duplicate_ids_independently(spark):
    leaked = generate_text(1, 12)
    clean = generate_text(2, 12)
    df = with_conflicting_columns(
        create_documents_df(
            spark,
            [leaked, leaked, clean, leaked, clean, None],
            [1, 1, 1, None, None, 2],
        ),
        "item_id",
    )
    benchmark_df = create_benchmark_df(spark, [leaked, leaked, leaked], [3, 3, None])
    assert tuples(find_contamination(df, benchmark_df), "doc_id", "n_items") == [
        *[(None, 0), (None, 2)],
        *[(1, 0), (1, 2), (1, 2)],
        (2, 0),
    ]
    clean_df = drop_contaminated(df, benchmark_df)
    assert clean_df.columns == df.columns
    assert tuples(clean_df, "doc_id", "text", "key") == [
        (None, clean, "key"),
        (1, clean, "key"),
        (2, None, "key"),
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [generate_text(1, 9)]),
        ).collect()
        == []
    )
    assert collect_by_doc_id(
        find_contamination(
            create_documents_df(spark, [generate_text(1, 9)]),
            create_benchmark_df(spark, []),
        ),
        "contaminated",
    ) == [False]
