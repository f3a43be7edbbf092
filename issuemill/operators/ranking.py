"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies row-number limits of up to 1,000 on the map side, so a skewed group shuffles at most ``limit``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1).drop("place")


def greatest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` of each group's greatest row according to ``order_by``, with nulls lowest.

    Streaming input uses a stateful aggregation that holds the greatest row seen so far.
    """
    if not df.isStreaming:
        return first_per_group(df, keys, [desc(name) for name in order_by]).select(
            *keys, *columns
        )
    greatest = F.max(struct(*dict.fromkeys([*order_by, *columns]))).alias("greatest")
    return (
        df.groupBy(*keys)
        .agg(greatest)
        .select(*keys, *(f"greatest.{name}" for name in columns))
    )
