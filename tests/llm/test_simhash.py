import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from issuemill.llm import bloom, gray_index
from issuemill.llm.queries import near_duplicates
from issuemill.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.builders import make_dataframe
from tests.comparison import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_hamming_pairs(
    values: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = ((left, right) for right in range(len(values)) for left in range(right))
    return [
        (left, right)
        for left, right in pairs
        if (values[left] ^ values[right]).bit_count() <= max_distance
    ]


def reference_connected_components(
    node_count: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = np.arange(node_count)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    """Return distinct fingerprints forming a dense cluster, chains of near neighbors, and isolated points."""
    rng = Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for step in range(700):
        origin = fingerprints[2] if step % 2 else rng.choice(fingerprints)
        fingerprints.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list(dict.fromkeys(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(300), 2**63, 2**64 - 1], np.uint64)
    assert (gray_index.gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_matches_brute_force_pairs_within_each_cell(
    clustered, distance, monkeypatch
):
    monkeypatch.setattr(gray_index, "PAIRS_PER_STEP", 200)
    index = gray_index.GrayIndex(
        np.arange(len(clustered)) % 3, np.array(clustered, np.uint64)
    )
    expected = [
        (left, right)
        for left, right in reference_hamming_pairs(clustered, distance)
        if left % 3 == right % 3
    ]
    actual = [
        tuple(sorted(pair))
        for batch in index.close_pairs(distance)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == sorted(expected)
    assert index.roots(distance).tolist() == reference_connected_components(
        len(clustered), expected
    )


@pytest.mark.parametrize("max_cell_size", [90, 20_000])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, set_conf, clustered, max_cell_size
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    signed = np.array(clustered, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_dataframe(
        spark, [(value,) for value in signed * 2], "fingerprint bigint"
    )
    edges = tuples(
        build_fingerprint_edges(fingerprints_df, SimHash(max_cell_size=max_cell_size))
    )
    actual = reference_connected_components(
        len(signed), [tuple(map(signed.index, edge)) for edge in edges]
    )
    assert actual == reference_connected_components(
        len(signed), reference_hamming_pairs(clustered, 3)
    )


def test_query_matches_all_pairs_comparison(spark, tmp_path, corpus_texts):
    words = generate_text(1, 900).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *corpus_texts,
        *(" ".join(words[i : i + 600]).upper() for i in range(0, 60, 3)),
    ]
    with_conflicting_columns(create_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_connected_components(
        len(fingerprints), reference_hamming_pairs(fingerprints, 3)
    )
    assert len(set(components)) < len(set(fingerprints)) - 10
    expected = [
        (f"{fingerprint:016x}", component)
        for fingerprint, component in zip(fingerprints, components)
    ]
    assert (
        collect_by_doc_id(
            near_duplicates(spark, str(tmp_path)), "fingerprint", "component_id"
        )
        == expected
    )


def test_fingerprint_includes_every_shingle_of_long_text():
    text = "a " * 70_000 + "b " * 70_100
    assert SimHash().fingerprint(text.encode()) % 2**64 == plain_fingerprint("b b b")


def test_dedup_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    docs_df = create_documents_df(
        spark,
        ["a", "A", "a", "b", "b", "c", None, " "],
        [5, 5, None, None, None, 5, 9, 8],
    )
    expected_groups = [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (8, 8),
        (9, 8),
    ]
    assert (
        tuples(near_duplicate_groups(docs_df), "doc_id", "component_id")
        == expected_groups
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs_df.union(docs_df)))
    assert deduped_df.columns == with_conflicting_columns(docs_df).columns
    assert sorted(
        (text.lower(), doc_id) for doc_id, text in tuples(deduped_df, "doc_id", "text")
    ) == [
        (" ", 8),
        ("a", 5),
        ("b", None),
        ("c", 5),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_dedup_shuffles_only_bloom_filter_matches_and_only_once(
    spark, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(create_documents_df(spark, ["a", "b", "b"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(key") == len(
        ["doubtful rows", "keys that go"]
    )
    assert (
        plan.index("Union")
        < plan.index("BroadcastHashJoin")
        < plan.index("Exchange hashpartitioning(key")
    )


@pytest.mark.parametrize("sieve_words", [1, 1 << 22])
def test_dedup_keeps_first_row_per_group_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(bloom, "MAX_SIEVE_WORDS", sieve_words)
    docs_df = create_documents_df(
        spark, [generate_text(i % 200, 30) for i in range(300)]
    )
    assert tuples(drop_near_duplicates(docs_df), "doc_id") == [(i,) for i in range(200)]
