"""Sharding by jump consistent hashing.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from issuemill.llm.frames import unique_column_name

# Slots are numbered in roughly SORT_BUCKETS buckets, with at least one per shard. Together, these two constants bound
# the size of the bucket offset table.
SORT_BUCKETS = 1 << 13
MAX_SHARDS = 1 << 20

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def compute_shard_id(key: Column, shard_count: int) -> Column:
    """Return the zero-based shard ID for a key. When a shard is added, keys only ever move to the new shard.

    The key is cast to a string before hashing, so its type does not matter. Null is a valid key.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")

    def to_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shard_count))

    return arrow_udf(to_shard_ids, "int")(xxhash64(key.cast("string")))


def jump_hash(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Compute the jump consistent hash of each key, advancing until its next candidate shard is out of range."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        next_shards = (
            (shards[active_indices] + 1.0)
            * (2.0**31 / ((states >> np.uint64(33)) + 1.0))
        ).astype(np.int64)
        in_range = next_shards < shard_count
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def assign_shards(
    df: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index per shard in deterministic pseudorandom order.

    To avoid sorting a whole shard in one task, rows are bucketed by the hash of ``key`` and ``salt_columns``, numbered
    per bucket, and offset by the cumulative count of earlier buckets. For skewed keys, pass columns that distinguish
    the rows as ``salt_columns``. Rows that tie on all of these columns, including nulls, get adjacent slots in
    arbitrary order. The counts require a second scan of just these columns, so ``df`` must be deterministic.
    """
    if shard_count > MAX_SHARDS:
        raise ValueError(f"There can be at most {MAX_SHARDS} shards.")
    bucket_column = unique_column_name(df, "place")
    offset_column = unique_column_name(df, "start")
    sort_hash = xxhash64(key, *salt_columns)
    shard = compute_shard_id(col(key), shard_count).alias("shard")
    bucket = pmod(sort_hash, lit(max(1, SORT_BUCKETS // shard_count))).alias("stretch")
    bucketed_df = df.withColumn(bucket_column, struct(shard, bucket))
    shard_window = Window.partitionBy(f"{bucket_column}.shard").orderBy(
        f"{bucket_column}.stretch"
    )
    offsets_df = (
        bucketed_df.groupBy(bucket_column)
        .count()
        .select(
            bucket_column,
            (F.sum("count").over(shard_window) - col("count")).alias(offset_column),
        )
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(bucket_column).orderBy(sort_hash, key, *salt_columns)
        )
        - 1
    )
    return (
        bucketed_df.join(broadcast(offsets_df), bucket_column)
        .withColumns(
            {
                "shard": col(f"{bucket_column}.shard"),
                "slot": col(offset_column) + index_in_bucket,
            }
        )
        .drop(bucket_column, offset_column)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
