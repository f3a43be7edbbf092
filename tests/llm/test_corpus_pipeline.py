"""Tests for the corpus pipeline. All documents are synthetic, including the email address in one of them."""

import numpy as np
import pytest

from corpus_pipeline import STAGES, run_pipeline
from tests.builders import make_dataframe
from tests.comparison import tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(9, 30)


def write_corpus(spark, data_dir, rows: list[tuple[int | None, str | None]]) -> str:
    df = make_dataframe(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)
    with_conflicting_columns(df, "kept", "pii").write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_dataframe(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, library_ids):
    long_text = generate_text(1, 3000)
    pii_prefix = generate_text(2, 60)
    texts = [
        long_text,
        long_text + " end",
        "too short",
        "spam " * 80,
        f"{generate_text(3, 60)} {BENCHMARK_TEXT}",
        f"{pii_prefix} jo@mail.example",
    ]
    pieces = tuples(
        run_pipeline(spark, write_corpus(spark, tmp_path, list(enumerate(texts)))),
        "doc_id",
        "piece",
        "token_ids",
    )
    assert {doc_id for doc_id, *_ in pieces} == {0, 5}
    ids = np.frombuffer(b"".join(token_bytes for *_, token_bytes in pieces), "<u4")
    assert ids.tolist() == [
        *library_ids(long_text),
        2,
        *library_ids(f"{pii_prefix} [EMAIL]"),
        2,
    ]


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("simhash_near_dedup", [None, 1, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3]),
        ("pii_redaction", [None, 1, 2, 3, 3, 4]),
        ("best_fit_packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept_ids):
    rows = [
        (None, generate_text(1, 60)),
        (1, None),
        (2, ""),
        *[(3, generate_text(2, 60))] * 2,
        (4, f"{generate_text(3, 60_000)} {BENCHMARK_TEXT}"),
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(STAGES)[name](spark, input_df, data_dir)
    if name == STAGES[-1][0]:
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == input_df.dtypes
    assert [doc_id for (doc_id,) in tuples(result_df, "doc_id")] == kept_ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect() == []
