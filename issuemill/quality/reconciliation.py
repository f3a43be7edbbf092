"""Reconciliation of loaded data against what the issue tracker reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from issuemill.models.facts import deduplicate_issues_by_url, with_comment_aggregates


def comment_count_mismatches(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Return issues whose loaded comment count differs from the count reported in their ``comments`` field."""
    return (
        with_comment_aggregates(issues, comments)
        .select(
            "issue_id",
            "repository",
            col("comments").alias("reported"),
            col("comment_count").alias("loaded"),
        )
        .filter(~col("reported").eqNullSafe(col("loaded")))
        .withColumn("missing", col("reported") - col("loaded"))
    )


def orphan_threads(
    comments: DataFrame, issues: DataFrame, issue_history: DataFrame
) -> DataFrame:
    """Return the issue URLs in ``comments`` that match none of the current ``issues``, each with a ``cause``.

    * ``no_url``: the comments have a null issue URL.
    * ``url_changed``: the URL appears in ``issue_history``, for example from before a repository was renamed.
    * ``issue_not_loaded``: no loaded issue ever had this URL.
    """
    threads = comments.groupBy("issue_url").agg(count("*").alias("comment_count"))
    former_issues = deduplicate_issues_by_url(
        issue_history.dropna(subset="issue_id")
    ).withColumnRenamed("issue_id", "former_issue_id")
    cause = when(isnull("issue_url"), "no_url").when(
        isnull("former_issue_id"), "issue_not_loaded"
    )
    return (
        threads.join(deduplicate_issues_by_url(issues), "issue_url", "left_anti")
        .join(former_issues, "issue_url", "left")
        .select(
            "issue_url",
            cause.otherwise("url_changed").alias("cause"),
            "former_issue_id",
            "comment_count",
        )
    )
