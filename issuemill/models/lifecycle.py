"""Issue lifecycle mart: comment and label metrics, time to first response and time to resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    count_distinct,
    size,
    sort_array,
    when,
)

from issuemill.functions.dates import seconds_to_days, seconds_to_hours, seconds_between
from issuemill.models.facts import deduplicate_issues_by_url
from issuemill.models.silver import explode_label_ids
from issuemill.operators.combine import lookup_join, with_shuffle_hint

ISSUE_COLUMNS = (
    "issue_id",
    "title",
    "state",
    "locked",
    "created_at",
    "updated_at",
    "closed_at",
)

# Silver columns required by ``build_lifecycle_from_records``.
ISSUE_INPUTS = (*ISSUE_COLUMNS, "issue_url", "label_ids")
COMMENT_INPUTS = ("issue_url", "user_id", "created_at")
LABEL_INPUTS = ("name",)


def build_lifecycle_from_facts(
    issues: DataFrame, comments: DataFrame, bridge: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the mart from the stored star schema, where comments already have an ``issue_id``."""
    return _join_issue_metrics(
        issues, discussion_metrics(comments, "issue_id"), label_metrics(bridge, labels)
    )


def build_lifecycle_from_records(
    issues: DataFrame, comments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the mart from current records, pre-aggregating comments to one row per issue URL before the join."""
    comment_stats = discussion_metrics(comments, "issue_url").join(
        deduplicate_issues_by_url(issues), "issue_url"
    )
    return _join_issue_metrics(
        issues, comment_stats, label_metrics(explode_label_ids(issues), labels)
    )


def discussion_metrics(comments: DataFrame, group_key: str) -> DataFrame:
    """Aggregate the comment count, distinct commenters and first and last comment times per ``group_key``.

    Spark counts distinct values in two stages, grouping first by key and user, which also mitigates key skew.
    """
    return comments.groupBy(group_key).agg(
        count("*").alias("comment_count"),
        count_distinct("user_id").alias("unique_commenters"),
        F.min("created_at").alias("first_comment_at"),
        F.max("created_at").alias("last_comment_at"),
    )


def label_metrics(bridge: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the label count and sorted, comma-separated label names per issue.

    Unmatched labels are excluded; labels with a null name are counted but not listed. Group size is bounded by the
    label list of a single payload.
    """
    names = sort_array(collect_list("name"))
    return (
        lookup_join(
            bridge,
            with_shuffle_hint(labels.select("label_id", "name")),
            "label_id",
            "inner",
        )
        .groupBy("issue_id")
        .agg(
            count("*").alias("label_count"),
            when(size(names) > 0, array_join(names, ", ")).alias("labels"),
        )
    )


def _join_issue_metrics(
    issues: DataFrame, comment_stats: DataFrame, label_stats: DataFrame
) -> DataFrame:
    return (
        issues.select(*ISSUE_COLUMNS)
        .join(with_shuffle_hint(comment_stats), "issue_id", "left")
        .join(with_shuffle_hint(label_stats), "issue_id", "left")
        .select(
            *ISSUE_COLUMNS,
            "comment_count",
            "unique_commenters",
            "first_comment_at",
            "last_comment_at",
            "label_count",
            "labels",
            seconds_to_hours(seconds_between("created_at", "first_comment_at")).alias(
                "hours_to_first_comment"
            ),
            seconds_to_days(
                seconds_between("first_comment_at", "last_comment_at")
            ).alias("discussion_duration_days"),
            seconds_to_days(seconds_between("created_at", "closed_at")).alias(
                "resolution_days"
            ),
        )
        .fillna(0, ["comment_count", "unique_commenters", "label_count"])
    )
