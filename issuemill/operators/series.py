"""Gap-filled time series."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, sequence, when


def running_series(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    totals: Mapping[str, str],
    unit: Literal["day", "month"] = "day",
) -> DataFrame:
    """Fill in missing days or months between each key's first and last period, and add running totals.

    ``df`` must have at most one row per key and period. ``totals`` maps each metric column to the name of its running
    total; metrics are 0 in the filled periods.

    Each window holds one row per period, regardless of the event count. Totals are computed on these sparse rows, then
    each row is exploded to fill the gap after it, so the dense series is never shuffled.
    """
    step = expr(f"interval 1 {unit}")
    window = Window.partitionBy(*keys).orderBy(period_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sparse = df.withColumns(
        {
            total: F.sum(metric).over(cumulative_window)
            for metric, total in totals.items()
        }
        | {"_quiet_until": coalesce(lead(period_col).over(window) - step, period_col)}
    )
    dense = sparse.select(
        "*", explode(sequence(period_col, "_quiet_until", step)).alias("_period")
    )
    is_observed = col("_period") == col(period_col)
    return dense.withColumns(
        {metric: when(is_observed, col(metric)).otherwise(0) for metric in totals}
        | {period_col: col("_period")}
    ).drop("_quiet_until", "_period")
