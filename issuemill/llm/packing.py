"""Pack documents into training sequences using bounded-space online best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    crc32,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from issuemill.llm.frames import with_computed_columns, sanitize_text
from issuemill.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from issuemill.llm.vocabulary import ID_TYPE, Vocabulary

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, token_ids: binary>>"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = 1024,
    max_open_bins: int = 1024,
    documents_per_lane: int = 20_000,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``eos_token_id``, so a null or empty text is one token long. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full. The output
    columns are the id, ``piece`` (zero-based), ``start`` (in the document), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` (in the sequence) and ``token_ids`` (little-endian 32-bit integers). If ``with_ids`` is false,
    ``token_ids`` is dropped early so that only a few bytes per piece are shuffled. Other input columns are ignored.
    Rows with null or duplicate ids are packed individually.

    Documents are hashed into buckets (lanes) of about ``documents_per_lane``, and each lane is packed in hash order
    with at most ``max_open_bins`` open bins. The result is therefore independent of partitioning and task retries, and
    duplicate texts are distributed evenly.
    """
    if min(capacity, max_open_bins, documents_per_lane) < 1:
        raise ValueError(
            "The capacity, the number of open bins and the lane size must be positive."
        )
    lane_count = max(1, ceil(documents.count() / documents_per_lane))
    texts_df = documents.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    encoder = vocabulary.encoder()
    tokenized_df = with_computed_columns(
        texts_df.withColumn("arrival", xxhash64("id", "text")),
        col("text"),
        lambda batch: [
            _split_into_pieces(*encoder.concatenated(batch), eos_token_id, capacity)
        ],
        _PIECES_SCHEMA,
    )
    pieces_df = tokenized_df.select("id", "arrival", inline("pieces")).withColumns(
        {"ids_crc32": crc32("token_ids"), "lane": pmod("arrival", lit(lane_count))}
    )
    payload_columns = ["token_ids"] if with_ids else []
    metadata_columns = ["piece", "start", "length", "ids_crc32"]
    # Assign lanes to partitions round-robin. Hash partitioning would give some tasks several lanes and others none.
    partition_count = min(
        lane_count, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_df = (
        pieces_df.select("lane", "arrival", "id", *metadata_columns, *payload_columns)
        .repartitionById(partition_count, col("lane").cast("int"))
        .sortWithinPartitions("lane", "arrival", "id", "piece")
    )
    assignment = inline(
        array(
            _assign_to_bins(
                col("lane"), col("length"), lane_count, capacity, max_open_bins
            )
        )
    )
    return sorted_df.select(
        col("id").alias(id_column), *metadata_columns, assignment, *payload_columns
    )


def assemble_sequences(pieces_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Group ``pack_documents`` output into one training row per ``sequence_id``, with ``input_ids`` and ``pieces``.

    ``input_ids`` is not padded. ``pieces`` lists each piece's ``offset``, ``length``, document id and ``piece`` in
    order, which a trainer needs to mask attention across documents. Null and duplicate ids get no special handling,
    and other columns are ignored. Each group is a single sequence, so its size is bounded by the capacity.
    """
    piece_struct = struct("offset", "length", id_column, "piece", "token_ids")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("pieces")
    )
    assembled_df = with_computed_columns(
        sequences_df,
        col("pieces.token_ids"),
        lambda batch: [_concat_token_ids(batch)],
        "input_ids array<int>",
    )
    boundaries = transform("pieces", lambda piece: piece.dropFields("token_ids"))
    return assembled_df.select("sequence_id", "input_ids", boundaries.alias("pieces"))


class OpenBins:
    """Tracks up to ``max_open_bins`` partly filled bins. Bit f of the bitset is set if a bin has exactly f free slots."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._bitset = self._open = self._begun = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin that fits it, or to a new bin. Return the bin id and the item's offset."""
        if candidate_bits := self._bitset >> length:
            free_slots = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._begun
            self._begun += 1
        if free_slots > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            self._by_free[free_slots - length].append(bin_id)
            self._bitset |= 1 << (free_slots - length)
            self._open += 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._by_free[free_slots].pop()
        if not self._by_free[free_slots]:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_into_pieces(
    token_ids: np.ndarray, offsets: np.ndarray, eos_token_id: int, capacity: int
) -> pa.Array:
    token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    columns = [
        piece_indices,
        ends - lengths,
        lengths,
        to_binary_array(token_ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["piece", "start", "length", "token_ids"]),
        piece_offsets,
    )


def _concat_token_ids(piece_token_ids: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_bytes(piece_token_ids.flatten())
    offsets = piece_token_ids.offsets.to_numpy()
    return to_list_array(
        np.frombuffer(data, ID_TYPE),
        byte_offsets[offsets - offsets[0]] // ID_TYPE.itemsize,
    )


def _assign_to_bins(
    lane: Column, length: Column, lane_count: int, capacity: int, max_open_bins: int
) -> Column:
    """Compute each piece's sequence id and offset. Partitions must be sorted by lane. Token ids stay in the JVM."""

    def assign_bins(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_lane = bins = None
        for lanes, lengths in batches:
            assignments = np.empty((2, len(lanes)), np.int64)
            for i, (piece_lane, piece_length) in enumerate(
                zip(lanes.to_pylist(), lengths.to_pylist())
            ):
                if piece_lane != current_lane:
                    current_lane = piece_lane
                    bins = OpenBins(capacity, max_open_bins)
                bin_id, offset = bins.place(piece_length)
                assignments[:, i] = bin_id * lane_count + piece_lane, offset
            yield pa.StructArray.from_arrays(
                list(assignments), ["sequence_id", "offset"]
            )

    # Each assignment depends on the preceding pieces, so Spark must not push filters below the UDF.
    return arrow_udf(assign_bins, "sequence_id long, offset long").asNondeterministic()(
        lane, length
    )
