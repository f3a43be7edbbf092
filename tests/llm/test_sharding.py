from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from xxhash import xxh64_intdigest

from issuemill.llm.queries import document_shards
from issuemill.llm.sharding import assign_shards, jump_hash, write_shards
from tests.comparison import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, shard_count: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < shard_count:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("shard_count", [1, 2, 16, 1000])
def test_vectorized_jump_hash_matches_scalar_reference(shard_count):
    keys = np.r_[
        np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64),
        np.array([0, 2**64 - 1], np.uint64),
    ]
    assert jump_hash(keys, shard_count).tolist() == [
        reference_jump_hash(key, shard_count) for key in keys.tolist()
    ]


def test_shards_stay_balanced_and_keys_move_only_to_new_shard():
    keys = np.random.default_rng(2).integers(0, 2**64, 170_000, np.uint64)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert np.bincount(after) == pytest.approx(10_000, rel=0.04)


def test_slots_are_contiguous_and_deterministic_with_hot_key(spark):
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 50 != 0, col("id").cast("string")
    )
    docs_df = with_conflicting_columns(
        spark.range(3000).select(col("id").alias("doc_id"), key.alias("source")),
        "shard",
        "slot",
    )
    first, second = (
        tuples(
            assign_shards(df, 5, "source", ["doc_id"]),
            "doc_id",
            "source",
            "shard",
            "slot",
            "place",
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert first == second and len(first) == 3000
    assert_contiguous_slots([row[2:4] for row in first])
    assert len({row[1:3] for row in first}) == len({row[1] for row in first})
    assert {row[4] for row in first} == {"place"}


def test_rows_with_null_or_duplicate_ids_get_unique_slots_and_are_written(
    spark, tmp_path
):
    assigned_df = assign_shards(
        create_documents_df(spark, ["a", "a", None, "", "b"], [1, 1, None, None, 2]), 3
    )
    assert_contiguous_slots(tuples(assigned_df, "shard", "slot"))
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert tuples(written_df, "doc_id", "text", "shard") == tuples(
        assigned_df, "doc_id", "text", "shard"
    )
    assert written_df.count() == 5


def test_manifest_handles_edge_case_texts(spark, tmp_path):
    create_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    keys = [
        xxh64_intdigest(str(doc_id).encode(), 42) for doc_id in range(len(contents))
    ]
    assert collect_by_doc_id(
        document_shards(spark, str(tmp_path)),
        "size",
        "text_crc32",
        "law",
        "shard",
        "grown_shard",
    ) == [
        (
            len(content) + 1,
            crc32(content),
            "key",
            reference_jump_hash(key, 16),
            reference_jump_hash(key, 17),
        )
        for content, key in zip(contents, keys)
    ]


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
