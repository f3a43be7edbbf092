"""Calendar rollup of the issue and comment facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
)

from issuemill.functions.dates import utc_date
from issuemill.operators.combine import union_all
from issuemill.sources.frames import constant_frame

_GRAINS = ("month", "quarter", "year", "total")


def build_calendar_rollup(
    issues: DataFrame, comments: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count events and distinct authors per month, quarter and year of the date dimension, with a grand total."""
    author = col("user_id")
    issue_events = array(
        _event_struct("issues_created", "created_at", author),
        _event_struct("issues_closed", "closed_at", None),
    )
    comment_events = array(_event_struct("comments_created", "created_at", author))
    events = union_all(
        [issues.select(inline(issue_events)), comments.select(inline(comment_events))]
    )
    metrics = {
        kind: col("kind") == kind
        for kind in ("issues_created", "issues_closed", "comments_created")
    }
    metrics["weekend_events"] = col("is_weekend")
    periods = ["year", "quarter", "month"]
    # Rollup replicates its input once per grain, so pre-aggregate to one row per month and author.
    # The date dimension has a fixed size, so it is safe to broadcast.
    monthly = (
        events.join(broadcast(dates), utc_date("time") == col("full_date"))
        .groupBy(*periods, "user_id")
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
    )
    # Rollup emits no grand total for empty input, so add a row of zeros with null periods and keep it only in the total.
    zero_row = constant_frame(
        dates.sparkSession, *(lit(0).alias(name) for name in metrics)
    )
    grain = lit(list(_GRAINS))[bit_count(grouping_id())]
    return (
        union_all([monthly, zero_row])
        .rollup(*periods)
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in metrics),
            count_distinct("user_id").alias("active_users"),
        )
        .filter(col("year").isNotNull() | (col("grain") == "total"))
        .select("grain", *periods, *metrics, "active_users")
    )


def _event_struct(kind: str, time_col: str, author: Column | None) -> Column:
    return struct(
        lit(kind).alias("kind"),
        col(time_col).alias("time"),
        lit(author).alias("user_id"),
    )
