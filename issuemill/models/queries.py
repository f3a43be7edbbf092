"""Entry points that build each model independently from a dataset's bronze tables.

Gold tables are written to the warehouse at ``warehouse_dir``, or to a scratch warehouse, and returned as stored.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from issuemill.models import backlog, dimensions, facts, lifecycle, silver
from issuemill.models.added_columns import with_added_columns
from issuemill.models.entities import COMMENTS, ISSUES, LABELS, MILESTONES
from issuemill.session import run_concurrently
from issuemill.sources.dataset import Dataset
from issuemill.sources.warehouse import Warehouse


def silver_issues(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish every raw issue payload as typed columns with lineage."""
    return silver.publish(
        "silver_issues", silver.records(Dataset(spark, data_dir).bronze, ISSUES, strict)
    )


def silver_comments(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish every raw comment payload as typed columns with lineage."""
    return silver.publish(
        "silver_comments",
        silver.records(Dataset(spark, data_dir).bronze, COMMENTS, strict),
    )


def silver_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish every raw label payload as typed columns with lineage."""
    return silver.publish(
        "silver_labels", silver.records(Dataset(spark, data_dir).bronze, LABELS, strict)
    )


def silver_milestones(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish every raw milestone payload as typed columns with lineage."""
    return silver.publish(
        "silver_milestones",
        silver.records(Dataset(spark, data_dir).bronze, MILESTONES, strict),
    )


def silver_issues_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the label list of every raw issue payload as issue-label pairs."""
    return silver.publish(
        "silver_issues_labels", silver.issues_labels(Dataset(spark, data_dir).bronze)
    )


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the most recently loaded record for each issue or comment author."""
    return silver.publish("silver_users", silver.users(Dataset(spark, data_dir).bronze))


def dim_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the most recently loaded record for each issue or comment author."""
    return (
        Warehouse(spark, warehouse_dir)
        .gold("dim_users")
        .replace(silver_users(spark, data_dir))
    )


def dim_labels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one current row per label."""
    labels = silver.current(
        Dataset(spark, data_dir).bronze, LABELS, *dimensions.LABEL_INPUTS
    )
    return Warehouse(spark, warehouse_dir).gold("dim_labels").replace(labels)


def dim_milestones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one current row per milestone, with date keys."""
    milestones = silver.current(
        Dataset(spark, data_dir).bronze, MILESTONES, *dimensions.MILESTONE_INPUTS
    )
    return (
        Warehouse(spark, warehouse_dir)
        .gold("dim_milestones")
        .replace(dimensions.build_dim_milestones(milestones))
    )


def dim_issues_labels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the bridge table between issues and their current labels."""
    issues = silver.current(Dataset(spark, data_dir).bronze, ISSUES, "label_ids")
    return (
        Warehouse(spark, warehouse_dir)
        .gold("dim_issues_labels")
        .replace(silver.explode_label_ids(issues))
    )


def fact_issues_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the issue fact from all bronze data. Required after changing how its columns are derived."""
    warehouse = Warehouse(spark, warehouse_dir)
    entity = with_added_columns(warehouse, ISSUES)
    issues = silver.current(
        Dataset(spark, data_dir).bronze, entity, *facts.ISSUE_INPUTS, *entity.added
    )
    return warehouse.gold("fact_issues").replace(facts.build_fact_issues(issues))


def fact_comments_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the comment fact from all bronze data, resolving every comment against the current issues."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    entity = with_added_columns(warehouse, COMMENTS)
    comments = silver.current(bronze, entity, *facts.COMMENT_INPUTS, *entity.added)
    issues = silver.current(bronze, ISSUES, "issue_url")
    return warehouse.gold("fact_comments").replace(
        facts.build_fact_comments(comments, issues)
    )


def mart_backlog_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily counts of created and closed issues, with running totals and the end-of-day backlog."""
    issues = silver.current(
        Dataset(spark, data_dir).bronze, ISSUES, *backlog.EVENT_TIMES
    )
    return (
        Warehouse(spark, warehouse_dir)
        .gold("mart_backlog_daily")
        .replace(backlog.daily_backlog(issues))
    )


def mart_issue_lifecycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each issue's comment and label metrics with its response, discussion and resolution times."""
    bronze = Dataset(spark, data_dir).bronze
    records = run_concurrently(
        spark,
        partial(silver.current, bronze, ISSUES, *lifecycle.ISSUE_INPUTS),
        partial(silver.current, bronze, COMMENTS, *lifecycle.COMMENT_INPUTS),
        partial(silver.current, bronze, LABELS, *lifecycle.LABEL_INPUTS),
    )
    mart = lifecycle.build_lifecycle_from_records(*records)
    return Warehouse(spark, warehouse_dir).gold("mart_issue_lifecycle").replace(mart)
