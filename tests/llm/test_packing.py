from collections import Counter
from itertools import accumulate, groupby
from random import Random
from zlib import crc32

import numpy as np
import pytest

from issuemill.llm.packing import OpenBins, assemble_sequences, pack_documents
from issuemill.llm.queries import packed_sequences
from tests.comparison import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    """Return each item's offset within its bin, using brute-force best-fit packing."""
    bin_loads, offsets = [], []
    for length in lengths:
        load = max((load for load in bin_loads if load + length <= capacity), default=0)
        offsets.append(load)
        if load:
            bin_loads.remove(load)
        if load + length < capacity:
            if len(bin_loads) == max_open_bins:
                bin_loads.remove(max(bin_loads))
            bin_loads.append(load + length)
    return offsets


def assert_contiguous_offsets(pieces: list, capacity: int) -> None:
    for _, sequence_pieces in groupby(
        sorted(pieces, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        sequence_pieces = list(sequence_pieces)
        *starts, end = accumulate((row.length for row in sequence_pieces), initial=0)
        assert [row.offset for row in sequence_pieces] == starts and end <= capacity


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_brute_force(limit):
    lengths = Random(limit).choices(range(1, 101), k=2000)
    bins = OpenBins(100, limit)
    assert [bins.place(length)[1] for length in lengths] == reference_best_fit(
        lengths, 100, limit
    )


def test_closes_fullest_bin_first():
    bins = OpenBins(10, 2)
    assert [bins.place(length) for length in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


def test_packing_is_lossless_and_independent_of_partitioning(
    spark, vocabulary, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (30, 31, 32, 63, 64)),
        *(generate_text(i, i) for i in range(60)),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, texts), "length", "offset", "sequence_id"
    )
    packed_dfs = [
        pack_documents(input_df, vocabulary, 2, 32, 4, documents_per_lane=30)
        for input_df in (df, df.repartition(3))
    ]
    assert tuples(packed_dfs[0]) == tuples(packed_dfs[1])
    assert tuples(packed_dfs[0].filter("doc_id = 50")) == [
        row for row in tuples(packed_dfs[1]) if row[0] == 50
    ]
    pieces = sorted(packed_dfs[0].collect())
    assert_contiguous_offsets(pieces, 32)
    for text, (_, doc_pieces) in zip(
        texts, groupby(pieces, lambda row: row.doc_id), strict=True
    ):
        doc_pieces, ids = list(doc_pieces), np.array([*library_ids(text), 2], "<u4")
        assert b"".join(row.token_ids for row in doc_pieces) == ids.tobytes()
        assert [row.piece for row in doc_pieces] == list(range(-(-len(ids) // 32)))
        assert all(row.length == 32 for row in doc_pieces[1:])
        assert all(
            row.ids_crc32 == crc32(ids[row.start : row.start + row.length])
            for row in doc_pieces
        )


def test_packs_every_row_with_null_or_duplicate_id(spark, vocabulary):
    packed_df = pack_documents(
        create_documents_df(spark, ["a", "a", None], [7, 7, None]), vocabulary, 2
    )
    assert tuples(packed_df, "doc_id", "length", "sequence_id") == [
        (None, 1, 0),
        (7, 2, 0),
        (7, 2, 0),
    ]


def test_assembled_sequences_contain_every_piece_at_its_offset(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "same id", "same id", "no id"]
    pieces_df = pack_documents(
        create_documents_df(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 77, 77, None]),
        vocabulary,
        2,
        64,
    )
    actual = Counter()
    for sequence_id, ids, boundaries in assemble_sequences(
        with_conflicting_columns(pieces_df.drop("start"), "input_ids")
    ).collect():
        assert [*(boundary.offset for boundary in boundaries), len(ids)] == [
            0,
            *accumulate(boundary.length for boundary in boundaries),
        ]
        for offset, length, doc_id, piece in boundaries:
            actual[
                sequence_id,
                offset,
                doc_id,
                piece,
                np.array(ids[offset : offset + length], "<u4").tobytes(),
            ] += 1
    assert actual == Counter(
        tuples(pieces_df, "sequence_id", "offset", "doc_id", "piece", "token_ids")
    )


def test_empty_input_produces_no_pieces_or_sequences(spark, vocabulary):
    pieces_df = pack_documents(create_documents_df(spark, []), vocabulary, 2)
    assert pieces_df.collect() == assemble_sequences(pieces_df).collect() == []


def test_packing_efficiency_is_high_on_realistic_documents(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    assert_contiguous_offsets(pieces, 1024)
    assert sum(row.length for row in pieces) > 0.96 * 1024 * len(
        {row.sequence_id for row in pieces}
    )
