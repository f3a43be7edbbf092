"""Size-bounded Bloom filters. The low bits of a 64-bit hash select a word, and the high bits select two bits in it.

The filters only prefilter rows before an exact join. A saturated filter prunes fewer rows but never changes the result.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

MAX_SIEVE_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_SHIFTS = (58, 52)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into definite non-matches and possible matches on ``key`` in ``lookup_df``.

    Only possible matches still need a join. The broadcast filter has at most ``MAX_SIEVE_WORDS`` rows of two integers.
    """
    size = min(MAX_SIEVE_WORDS, 1 << (key_count // _KEYS_PER_WORD).bit_length())
    filter_words = broadcast(_build_filter_words(lookup_df, xxhash64("key"), size))
    hashed_df = df.select(struct("*").alias("whole"), xxhash64("key").alias("hash"))
    probed_df = hashed_df.join(
        filter_words, col("hash").bitwiseAND(size - 1) == col("at"), "left"
    )
    mask = _bit_mask(col("hash"))
    might_match = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(~might_match).select("whole.*"), probed_df.filter(
        might_match
    ).select("whole.*")


def collect_filter(df: DataFrame, hash_column: Column, size: int) -> np.ndarray:
    """Collect a Bloom filter of ``hash_column`` as an array of ``size`` words. ``size`` must be a power of two."""
    nonzero_words = _build_filter_words(df, hash_column, size).toArrow()
    filter_words = np.zeros(size, np.int64)
    filter_words[nonzero_words["at"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return filter_words


def probe_filter(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that a collected filter might contain."""
    probed_words = filter_words[hashes & (len(filter_words) - 1)]
    first_bit, second_bit = (
        probed_words >> (hashes >> shift & 63) for shift in _SHIFTS
    )
    return np.flatnonzero(first_bit & second_bit & 1)


def _build_filter_words(df: DataFrame, hash_column: Column, size: int) -> DataFrame:
    return df.groupBy(hash_column.bitwiseAND(size - 1).alias("at")).agg(
        bit_or(_bit_mask(hash_column)).alias("bits")
    )


def _bit_mask(hash_column: Column) -> Column:
    bit_positions = (
        shiftright(hash_column, shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)
