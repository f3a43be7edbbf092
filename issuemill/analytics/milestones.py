"""Milestone progress and burndown reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
)

from issuemill.functions.dates import timestamp_literal, utc_date
from issuemill.models.backlog import count_events, explode_issue_events, running_backlog
from issuemill.operators.combine import lookup_join


def progress(milestones: DataFrame, issues: DataFrame, as_of: datetime) -> DataFrame:
    """Count each milestone's total, closed and late-closed issues, and flag milestones overdue at ``as_of``."""
    close_times = issues.select("milestone_id", "closed_at")
    counts = (
        lookup_join(
            close_times,
            milestones.select("milestone_id", "due_on"),
            "milestone_id",
            "inner",
        )
        .groupBy("milestone_id")
        .agg(
            count("*").alias("issue_count"),
            count("closed_at").alias("closed_count"),
            count_if(col("closed_at") > col("due_on")).alias("closed_late"),
        )
    )
    is_overdue = (col("due_on") < timestamp_literal(as_of)) & col("closed_at").isNull()
    return (
        milestones.join(counts, "milestone_id", "left")
        .fillna(0)
        .select(
            *(
                "milestone_id",
                "title",
                "due_on",
                "issue_count",
                "closed_count",
                "closed_late",
            ),
            try_divide("closed_count", "issue_count").alias("closed_share"),
            coalesce(is_overdue, lit(False)).alias("is_overdue"),
        )
    )


def compute_burndown(milestones: DataFrame, issues: DataFrame) -> DataFrame:
    """Count issues created, closed and remaining per milestone and day, along with the days until the due date."""
    keys = ["milestone_id"]
    counts = count_events(
        explode_issue_events(issues.filter(col("created_at").isNotNull()), keys), keys
    )
    return running_backlog(
        counts.join(milestones.select(*keys, "due_on"), keys), keys
    ).select(
        *keys,
        "full_date",
        "issues_created",
        "issues_closed",
        col("backlog").alias("remaining"),
        datediff(utc_date("due_on"), "full_date").alias("days_to_due"),
    )
