import os
from random import Random

import pyarrow as pa
import pytest

from issuemill.llm.queries import document_token_counts
from issuemill.llm.token_counts import BpeTokenCounter, count_tokens
from issuemill.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def jumbled_texts() -> list[str]:
    fragments = [
        *"aZé9 \n\t\r\v.,'!_<|-\u00a0\u2028\u0085\u1680\u001cà語😀",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]


def test_counts_match_reference_tokenizer_on_edge_cases(
    spark, vocabulary, library_ids, jumbled_texts
):
    texts = [*EDGE_CASE_TEXTS, *jumbled_texts, "many words, " * 50_000]
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, texts), "n_tokens"),
        vocabulary,
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(library_ids(text)) for text in texts
    ]


def test_chunked_encoding_matches_whole_text_encoding(
    vocabulary, library_ids, jumbled_texts
):
    ids, offsets = vocabulary.encoder().concatenated(pa.array(jumbled_texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(library_ids, jumbled_texts)
    ]


@pytest.mark.parametrize(
    "word, merges",
    [("", 0), ("a", 0), ("abc", 1), ("aaa", 2), ("aaaa", 2), ("aabcd", 3)],
)
def test_bpe_merges_lowest_rank_first_then_leftmost(word, merges):
    merge_table = [
        ["b", "c"],
        ["a", "a"],
        ["a", "b"],
        ["ab", "c"],
        ["aa", "a"],
        ["bc", "d"],
    ]
    assert BpeTokenCounter(merge_table).count(word) == merges


def test_query_counts_bytes_and_flags_documents_over_token_limit(
    spark, corpus_dir, corpus_texts, library_ids
):
    expected = [
        (len(text.encode()), count := len(library_ids(text)), count > 512)
        for text in corpus_texts
    ]
    assert (
        collect_by_doc_id(
            document_token_counts(spark, corpus_dir),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_empty_input_returns_no_counts(spark, vocabulary):
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
