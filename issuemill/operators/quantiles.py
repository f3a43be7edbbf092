"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exists, floor, when

from issuemill.operators.combine import null_safe_join

# Roughly the square root of the number of seconds in a century, which balances bucket count against bucket size.
RANGE_WIDTH = 65_536


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    convert: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Return one row per group, with a column for each of ``quantiles``.

    ``histogram`` has one row per group and integer ``value``, with its ``frequency``. It is read twice, so it should be
    materialized. Null values are ignored. Quantile p is linearly interpolated at position p * (n - 1) of the n sorted
    values, after applying the order-preserving function ``convert`` to the two adjacent values.

    Spark's ``percentile`` collects a whole group in one task. This function buckets values by range, uses cumulative
    counts to find the buckets holding the target positions, and sorts only those. No window grows with the row count.
    """
    values = histogram.filter(col("value").isNotNull()).select(
        *keys, "value", "frequency", floor(col("value") / RANGE_WIDTH).alias("range")
    )
    group_window = Window.partitionBy(*keys)
    buckets = (
        values.groupBy(*keys, "range")
        .agg(F.sum("frequency").alias("in_range"))
        .withColumns(
            {
                "below_range": F.sum("in_range").over(group_window.orderBy("range"))
                - col("in_range"),
                "last_position": F.sum("in_range").over(group_window) - 1,
            }
        )
    )
    positions = {
        name: col("last_position") * probability
        for name, probability in quantiles.items()
    }
    start = col("below_range")
    end = col("below_range") + col("in_range")
    target_buckets = buckets.filter(
        exists(array(*positions.values()), lambda pos: (pos > start - 1) & (pos < end))
    )

    cumulative_count = start + F.sum("frequency").over(
        Window.partitionBy(*keys, "range").orderBy("value")
    )
    ranked = null_safe_join(values, target_buckets, [*keys, "range"]).withColumn(
        "up_to_value", cumulative_count
    )

    def value_at(position: Column) -> Column:
        return convert(F.min(when(col("up_to_value") > position, col("value"))))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        ranked.groupBy(*keys, "last_position")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .drop("last_position")
    )
