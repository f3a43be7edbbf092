import pyarrow as pa
from pyspark.sql.functions import col, lit

from issuemill.llm import chunks, frames
from tests.builders import make_dataframe
from tests.comparison import tuples
from tests.llm.corpus import collect_by_doc_id, create_documents_df


def test_computed_columns_overwrite_case_insensitively_and_evaluate_udf_once(
    spark, capsys
):
    df = create_documents_df(spark, ["ab", None]).withColumns(
        {"SIZE": lit("old"), "size_": lit("other")}
    )
    result_df = frames.with_computed_columns(
        df,
        frames.sanitize_text("text"),
        lambda texts: [map(len, texts.to_pylist())],
        "size long",
    )
    assert result_df.columns == ["doc_id", "text", "size_", "size"]
    assert tuples(result_df) == [(0, "ab", "other", 2), (1, None, "other", 0)]
    result_df.filter("size > 1").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_limits_udf_batch_size_without_splitting_values(spark, monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 100)
    df = create_documents_df(spark, ["x" * 40] * 7 + ["x" * 500]).coalesce(1)
    batch_sizes_df = frames.with_computed_columns(
        df, col("text"), lambda texts: [[len(texts)] * len(texts)], "together long"
    )
    assert collect_by_doc_id(batch_sizes_df, "together") == [2] * 6 + [1, 1]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    assert tuples(
        make_dataframe(spark, [(b"a\xffb",)], "text binary").select(
            frames.sanitize_text("text")
        )
    ) == [("a\ufffdb",)]


def test_cache_computes_each_chunk_once_and_returns_same_result_after_eviction(
    monkeypatch,
):
    cache_misses = []

    def encode_uppercase(batch: list[str]) -> list[bytes]:
        cache_misses.extend(batch)
        return [chunk.upper().encode() for chunk in batch]

    cache = chunks.ChunkCache(encode_uppercase, "u1")
    texts = pa.array(["a b b.", "", "a  b"])
    results = [cache.concatenated(texts), cache.concatenated(texts)]
    assert cache_misses == ["a", " b", ".", "  b"]
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 0)
    results.append(cache.concatenated(texts))
    assert len(cache_misses) == 8
    assert {(data.tobytes(), *offsets) for data, offsets in results} == {
        (b"A B B.A  B", 0, 6, 6, 10)
    }
