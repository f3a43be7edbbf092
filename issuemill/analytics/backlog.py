"""Backlog reports: trends by label, aging, stale issues, triage priority and spike detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    equal_null,
    greatest,
    sqrt,
    struct,
    trunc,
    unix_date,
    when,
)

from issuemill.analytics.contributors import is_human_author
from issuemill.enrichment.verdicts import severity_rank
from issuemill.functions.dates import full_days_between, timestamp_literal, utc_date
from issuemill.models.backlog import count_events, explode_issue_events, running_backlog
from issuemill.models.facts import with_comment_aggregates
from issuemill.operators.ranking import top_per_group

BASELINE_DAYS = 28
SPIKE_STDDEV_THRESHOLD = 3
SPIKE_MIN_ISSUES = 3


def compute_monthly_backlog_by_label(labelled_issues: DataFrame) -> DataFrame:
    """Count issues created and closed per ``label_name`` and month, along with the month-end backlog."""
    keys = ["label_name"]
    events = explode_issue_events(
        labelled_issues.filter(col("created_at").isNotNull()), keys
    )
    counts = count_events(
        events.withColumn("full_date", trunc("full_date", "month")), keys
    )
    return running_backlog(counts, keys, "month").select(
        *keys,
        col("full_date").alias("month_start_date"),
        "issues_created",
        "issues_closed",
        "backlog"
    )


def compute_backlog_aging(
    issues: DataFrame, comments: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the issues open at ``as_of`` per repository and age band, and how many of them have no comments."""
    as_of_ts = timestamp_literal(as_of)
    age = full_days_between("created_at", as_of_ts)
    age_band = (
        when(age < 7, "0-6")
        .when(age < 30, "7-29")
        .when(age < 365, "30-364")
        .otherwise("365+")
    )
    return (
        with_comment_aggregates(issues, comments)
        .filter(_is_open_at(as_of_ts))
        .groupBy("repository", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_issues"),
            count_if(col("comment_count") == 0).alias("uncommented"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def find_stale_issues(
    issues: DataFrame, comments: DataFrame, as_of: datetime, idle_days: int
) -> DataFrame:
    """Return issues open at ``as_of`` with no human activity for at least ``idle_days``, and who each is waiting on.

    Bot comments are excluded because automated reminders would make an abandoned issue look active.
    """
    as_of_ts = timestamp_literal(as_of)
    human_comments = comments.filter(is_human_author() & (col("created_at") < as_of_ts))
    last_comment = F.max(struct("created_at", "comment_id", "user_id")).alias("last")
    was_answered = col("last").isNotNull() & ~equal_null("last.user_id", "user_id")
    return (
        with_comment_aggregates(issues, human_comments, last_comment)
        .filter(_is_open_at(as_of_ts))
        .select(
            "issue_id",
            "repository",
            when(was_answered, "author").otherwise("maintainers").alias("waiting_on"),
            greatest("created_at", "last.created_at").alias("last_activity_at"),
        )
        .withColumn("idle_days", full_days_between("last_activity_at", as_of_ts))
        .filter(col("idle_days") >= idle_days)
    )


def triage_queue(issues: DataFrame, severities: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` open issues per repository, ordered by highest severity, then oldest first."""
    candidates = issues.filter(col("closed_at").isNull()).join(severities, "issue_id")
    order_by = [severity_rank(), asc_nulls_last("created_at"), "issue_id"]
    return top_per_group(candidates, ["repository"], order_by, top_n).select(
        "repository", "place", "issue_id", "severity", "title", "created_at"
    )


def detect_spikes(issues: DataFrame) -> DataFrame:
    """Find days when a repository's new issue count is far above its mean over the previous ``BASELINE_DAYS`` days.

    Days with no issues add nothing to the sum or sum of squares, so the baseline needs no gap filling. The comparison
    is rearranged to use integer arithmetic, which avoids rounding errors for counts exactly on the threshold.
    """
    count = col("issues_created")
    baseline = (
        Window.partitionBy("repository")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    total, sum_squares = (
        col(name).cast("decimal(38,0)") for name in ("total", "squares")
    )
    excess = BASELINE_DAYS * count - total
    scaled_var = BASELINE_DAYS * sum_squares - total * total
    return (
        issues.filter(col("created_at").isNotNull())
        .groupBy("repository", utc_date("created_at").alias("full_date"))
        .agg(F.count("*").alias("issues_created"))
        .withColumns(
            {
                "total": F.sum(count).over(baseline),
                "squares": F.sum(count * count).over(baseline),
            }
        )
        .fillna(0, ["total", "squares"])
        .filter(
            (count >= SPIKE_MIN_ISSUES)
            & (excess > 0)
            & (excess * excess > SPIKE_STDDEV_THRESHOLD**2 * scaled_var)
        )
        .select(
            "repository",
            "full_date",
            count,
            (col("total") / BASELINE_DAYS).alias("baseline_mean"),
            (sqrt(scaled_var) / BASELINE_DAYS).alias("baseline_stddev"),
        )
    )


def _is_open_at(as_of: Column) -> Column:
    return (col("created_at") < as_of) & (
        col("closed_at").isNull() | (col("closed_at") >= as_of)
    )
