"""SimHash near-duplicate detection. Finds all matches within the Hamming distance threshold without shuffling text.

Fingerprints are deduplicated, then bucketed so that any two within the threshold share a bucket (the ``cell`` column).
Each bucket is searched with a Gray-order index, which emits a spanning forest instead of all pairs. The forests are
then merged into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from issuemill.llm.bloom import split_by_bloom_filter
from issuemill.llm.frames import with_computed_columns, document_key, sanitize_text
from issuemill.llm.gray_index import GrayIndex
from issuemill.operators.combine import lookup_join, union_all
from issuemill.operators.graphs import connected_components
from issuemill.sources.scratch import materialize, materialize_with_metrics

_SHINGLES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. ``max_cell_size`` limits the fingerprints per search bucket and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_cell_size: int = 20_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.max_cell_size < 2**self.max_distance
        ):
            raise ValueError(
                "Shingles need a word, and cells room for 2 ** max_distance fingerprints."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return a signed 64-bit fingerprint with the bits that are set in over half of the XXH64 shingle hashes.

        Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than ``shingle_words`` forms one shingle,
        and text with no words has fingerprint 0. Shingles are weighted by frequency.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )


def near_duplicate_groups(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved and share a
    component. Rows with null IDs still connect other rows, but ``component_id`` is null only if every ID in the
    component is null. Other columns are ignored.
    """
    members_df = _assign_components(documents, simhash, id_column, text_column)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("key.id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, "component").select(
        col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the smallest ID and preserving all columns.

    Null IDs sort last. Ties are broken by text hash, then by the remaining columns. A Bloom filter lets nearly all
    rows without duplicates bypass the shuffle.
    """
    members_df = _assign_components(documents, simhash, id_column, text_column)
    canonical_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    groups_df = (
        members_df.groupBy("component")
        .agg(canonical_key.alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    duplicate_keys_df = lookup_join(members_df, groups_df, "component", "inner").select(
        col("key").cast("string"), (col("key") == col("first")).alias("stays")
    )
    duplicate_keys_df, duplicate_key_count = materialize_with_metrics(
        duplicate_keys_df.distinct(), count("*")
    )
    # String join keys have the same type on both sides. Casting between structs would shuffle the rows a second time.
    nested_df = documents.select(
        document_key(id_column, text_column).cast("string").alias("key"),
        struct("*").alias("row"),
        struct("*")
        .withField(text_column, lit(""))
        .cast("string")
        .alias("other_columns"),
    )
    unique_df, candidates_df = split_by_bloom_filter(
        nested_df, duplicate_keys_df, duplicate_key_count
    )
    # Rank first so that duplicate rows are dropped before the shuffle and the join reuses the window's partitioning.
    ranked_df = candidates_df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("other_columns"))
    )
    deduplicated_df = ranked_df.filter("rank = 1").join(
        duplicate_keys_df.filter("not stays"), "key", "left_anti"
    )
    return unique_df.select("row").union(deduplicated_df.select("row")).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as all matching fingerprint pairs.

    When the bits are split into ``max_distance + 1`` blocks, matching fingerprints agree on at least one whole block,
    so buckets are keyed by block and block value. Oversized buckets are split recursively on their varying bits.
    """
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    root_bucket_df = distinct_df.withColumns(
        {"cell": lit(0), "blocks": _initial_block_masks(simhash.max_distance + 1)}
    )
    bucketed_df = _explode_into_buckets(root_bucket_df)
    finalized_dfs = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats_df = bucketed_df.groupBy("cell").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_df = bucket_stats_df.filter(
            col("size") > simhash.max_cell_size
        ).select("cell", _varying_block_masks(simhash.max_distance + 1))
        oversized_df, oversized_count = materialize_with_metrics(
            oversized_df, count("*")
        )
        if not oversized_count:
            break
        joined_df = materialize(lookup_join(bucketed_df, oversized_df, "cell"))
        finalized_dfs.append(joined_df.filter("blocks is null").drop("blocks"))
        bucketed_df = _explode_into_buckets(joined_df)
    sorted_df = (
        union_all([bucketed_df, *finalized_dfs])
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return sorted_df.mapInArrow(
        lambda batches: _find_edges_in_buckets(batches, simhash.max_distance),
        "source long, target long",
    )


def _assign_components(
    documents: DataFrame, simhash: SimHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component``, the smallest fingerprint in its component."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                simhash.fingerprint(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    keyed_df = documents.select(
        document_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    fingerprints_df = materialize(
        with_computed_columns(
            keyed_df, col("text"), compute_fingerprints, "fingerprint long"
        ).drop("text")
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, simhash)
    ).withColumnRenamed("node", "fingerprint")
    return lookup_join(fingerprints_df, components_df, "fingerprint").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _initial_block_masks(block_count: int) -> Column:
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, block_count))
            for block in range(block_count)
        ],
        np.uint64,
    )
    return array(*(lit(mask).cast("long") for mask in masks.view(np.int64).tolist()))


def _varying_block_masks(block_count: int) -> Column:
    """Distribute the set bits of the ``varying`` column round-robin across ``block_count`` masks."""
    bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % block_count == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(block_count - 1)), build_mask).alias("blocks")


def _explode_into_buckets(df: DataFrame) -> DataFrame:
    """Emit one row per fingerprint and block. Bucket IDs are hashes, and a collision only merges two buckets."""
    exploded_df = df.select("cell", "fingerprint", explode("blocks").alias("block"))
    bucket_id = xxhash64("cell", "block", col("fingerprint").bitwiseAND(col("block")))
    return exploded_df.select(bucket_id.alias("cell"), "fingerprint")


def _find_edges_in_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for bucket_ids, fingerprints in _rebatch_by_bucket(batches):
        roots = fingerprints[
            GrayIndex(bucket_ids, fingerprints.view(np.uint64)).roots(max_distance)
        ]
        has_edge = roots != fingerprints
        yield pa.record_batch(
            {"source": fingerprints[has_edge], "target": roots[has_edge]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Realign batch boundaries so that no bucket spans two batches. The input must be sorted by bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if buffer.size and (
            last_bucket_start := np.searchsorted(buffer[0], buffer[0, -1])
        ):
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer
