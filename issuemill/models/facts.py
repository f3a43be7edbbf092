"""Build the issue and comment fact tables from current records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from issuemill.functions.dates import date_keys
from issuemill.models.entities import COMMENTS, ISSUES
from issuemill.models.silver import LINEAGE
from issuemill.operators.combine import lookup_join, with_shuffle_hint

# Silver columns required by each fact table.
ISSUE_INPUTS = (*ISSUES.published, *LINEAGE)
COMMENT_INPUTS = (*COMMENTS.published, "ingestion_timestamp")

ISSUE_EVENTS = {"created": "created_at", "updated": "updated_at", "closed": "closed_at"}
COMMENT_EVENTS = {"created": "created_at", "updated": "updated_at"}


def build_fact_issues(issues: DataFrame) -> DataFrame:
    """Build the issue fact with date keys. Columns outside ``ISSUE_INPUTS`` pass through to allow schema evolution."""
    extra_columns = [name for name in issues.columns if name not in ISSUE_INPUTS]
    return issues.select(
        *ISSUES.published, *date_keys(**ISSUE_EVENTS), *LINEAGE, *extra_columns
    )


def build_fact_comments(comments: DataFrame, issues: DataFrame) -> DataFrame:
    """Build the comment fact with date keys, replacing ``issue_url`` with ``issue_id`` (null for orphan comments)."""
    extra_columns = [name for name in comments.columns if name not in COMMENT_INPUTS]
    return with_issue_id(comments, issues).select(
        *("issue_id" if name == "issue_url" else name for name in COMMENTS.published),
        *date_keys(**COMMENT_EVENTS),
        "ingestion_timestamp",
        *extra_columns,
    )


def deduplicate_issues_by_url(issues: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``issue_url``, with its ``issue_id`` and ``columns``.

    Multiple issues can share a URL. The one with the smallest id is kept so that joins do not duplicate comments.
    """
    min_issue = F.min(struct("issue_id", *columns)).alias("owner")
    return (
        issues.filter(col("issue_url").isNotNull())
        .groupBy("issue_url")
        .agg(min_issue)
        .select("issue_url", "owner.*")
    )


def with_issue_id(df: DataFrame, issues: DataFrame) -> DataFrame:
    """Add ``issue_id`` by looking up each row's ``issue_url``. Unmatched rows get null."""
    return lookup_join(
        df, with_shuffle_hint(deduplicate_issues_by_url(issues)), "issue_url"
    )


def with_comment_aggregates(
    issues: DataFrame, comments: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``comment_count`` and the given comment ``aggregates`` to each issue. ``issues`` is read twice."""
    metrics_by_url = comments.groupBy("issue_url").agg(
        count("*").alias("comment_count"), *aggregates
    )
    metrics_by_issue = metrics_by_url.join(
        deduplicate_issues_by_url(issues), "issue_url"
    ).drop("issue_url")
    return issues.join(metrics_by_issue, "issue_id", "left").fillna(0, "comment_count")
