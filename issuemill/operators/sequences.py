"""Lag and sessionization operators for ordered rows within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    spark_partition_id,
    struct,
    unix_micros,
)

from issuemill.operators.combine import union_all
from issuemill.sources.scratch import materialize


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, or null for the first row.

    A plain ``lag`` would sort a skewed group in one task. Instead, rows are range-partitioned evenly, regardless of
    group boundaries, and lagged within each partition. A partition's first row gets its predecessor from a second
    window over the boundary rows only. ``order_by`` must be unique within a group.
    """
    current = struct(*columns)
    window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    # Range boundaries are sampled, so materialize the rows to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {
                "previous": lag(current).over(window),
                "_last": lead("_slice").over(window).isNull(),
            }
        )
    )
    is_first_row = col("previous").isNull()
    first_rows = (
        partitioned.filter(is_first_row | col("_last"))
        .withColumn(
            "_across", lag(current).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(is_first_row)
        .withColumn("previous", col("_across"))
    )
    return union_all([partitioned.filter(~is_first_row), first_rows]).select(
        *df.columns, "previous"
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap_micros: int, count_col: str
) -> DataFrame:
    """Merge intervals within a group that overlap or are at most ``gap_micros`` apart.

    Input and output both have ``session_start``, ``session_end`` and the column named by ``count_col``, so previous
    results can be merged with new intervals. Callers pre-aggregate events to one interval per time bucket, which bounds
    the window size by the number of buckets.
    """
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("session_start") - unix_micros(max_previous_end) > gap_micros
    )
    return (
        intervals.withColumn("_break", is_new_session)
        .withColumn("_session", count_if("_break").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum(count_col).alias(count_col),
        )
        .drop("_session")
    )
