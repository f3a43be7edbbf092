"""Daily backlog mart: issues created and closed per day, and the number still open at end of day.

An issue counts as closed based on ``closed_at``, regardless of state, so reopening it retroactively removes its close
event.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct, when

from issuemill.functions.dates import CALENDAR, Calendar, date_key, utc_date
from issuemill.operators.series import running_series

EVENT_COUNTS = {
    "issues_created": "created_at",
    "issues_updated": "updated_at",
    "issues_closed": "closed_at",
}
EVENT_TIMES = tuple(EVENT_COUNTS.values())

_FLOW_TOTALS = {
    "issues_created": "cumulative_created",
    "issues_closed": "cumulative_closed",
}


def daily_backlog(
    issues: DataFrame, keys: Sequence[str] = (), calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return one row per key and day, from the first creation to the last event, clipped to the calendar range."""
    return backlog_from_counts(
        count_events(explode_issue_events(issues, keys), keys), keys, calendar
    )


def explode_issue_events(
    issues: DataFrame, keys: Sequence[str] = (), weight: int = 1
) -> DataFrame:
    """Return one row per issue event, with ``weight`` in that event's count column. A weight of -1 retracts events."""

    def build_event(count_column: str, time_column: str) -> Column:
        counts = (
            lit(weight if name == count_column else 0).cast("bigint").alias(name)
            for name in EVENT_COUNTS
        )
        return struct(utc_date(time_column).alias("full_date"), *counts)

    events = [
        build_event(name, time_column)
        for name, time_column in EVENT_COUNTS.items()
        if time_column in issues.columns
    ]
    return issues.select(*keys, inline(array(*events))).filter(
        col("full_date").isNotNull()
    )


def count_events(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum event counts per key and day. The input may include previously aggregated rows."""
    return events.groupBy(*keys, "full_date").agg(
        *(F.sum(name).alias(name) for name in EVENT_COUNTS)
    )


def running_backlog(
    counts: DataFrame, keys: Sequence[str] = (), unit: str = "day"
) -> DataFrame:
    """Fill gaps in the time series and add the running totals and ``backlog``."""
    series_df = running_series(counts, keys, "full_date", _FLOW_TOTALS, unit)
    return series_df.withColumn(
        "backlog", col("cumulative_created") - col("cumulative_closed")
    )


def backlog_from_counts(
    counts: DataFrame, keys: Sequence[str] = (), calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the backlog mart from ``count_events`` output, whose daily grain keeps window partitions small.

    Events outside the calendar range are not counted, but extend the series to the calendar boundary. Their dates are
    clamped to one day beyond the boundary, and those rows are filtered out after gap filling.
    """
    day = col("full_date")
    one_day = timedelta(days=1)
    first_creation = F.min(when(col("issues_created") > 0, day)).over(
        Window.partitionBy(*keys)
    )
    clamped_day = least(
        greatest(day, lit(calendar.first_day - one_day)),
        lit(calendar.last_day + one_day),
    )
    daily_counts_df = (
        counts.withColumn("first_creation", first_creation)
        .filter(day >= col("first_creation"))
        .groupBy(*keys, clamped_day.alias("full_date"))
        .agg(
            *(
                F.sum(when(calendar.covers(day), col(metric)).otherwise(0)).alias(
                    metric
                )
                for metric in _FLOW_TOTALS
            )
        )
    )
    return (
        running_backlog(daily_counts_df, keys)
        .filter(calendar.covers(day))
        .select(
            *keys,
            date_key(day).alias("date_key"),
            day,
            *_FLOW_TOTALS,
            (col("issues_created") - col("issues_closed")).alias("net_change"),
            *_FLOW_TOTALS.values(),
            "backlog",
        )
    )
