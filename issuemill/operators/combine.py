"""Joins, unions and upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` with one row per join key.

    Adaptive query execution splits skewed partitions only if both sides come directly from a shuffle. A lookup table
    that was just aggregated by the join key is already partitioned, which silently disables skew join optimization.
    Joining on a computed copy of the key forces a separate shuffle. No join hint is applied: Spark broadcasts the
    lookup table only if it is below the session's broadcast threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the data is not broadcast in its next join.

    Spark's estimates use compressed sizes, so even a million keys can fall below the broadcast threshold. A job that
    joins such tables repeatedly would collect one on the driver each time.
    """
    return df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``delta`` into ``target``, replacing all rows with matching keys. New columns are null in other rows."""
    return union_all(
        [null_safe_join(target, delta.select(*keys), keys, "left_anti"), delta]
    )
