"""Queries over a dataset's load history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from issuemill.history import issues, loads
from issuemill.history.periods import build_validity_periods
from issuemill.models import backlog, silver
from issuemill.models.entities import COMMENTS, ENTITIES, ISSUES
from issuemill.operators.combine import union_all
from issuemill.sources.dataset import Dataset
from issuemill.sources.warehouse import Warehouse


def issue_state_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each issue's state, title, milestone and lock status."""
    tracked_columns = ("state", "title", "milestone_id", "locked")
    periods = build_validity_periods(
        silver.versions(Dataset(spark, data_dir).bronze, ISSUES, *tracked_columns),
        "issue_id",
        tracked_columns,
    )
    return Warehouse(spark, warehouse_dir).gold("issue_state_history").replace(periods)


def user_name_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's name, type and admin flag, so former usernames can be traced."""
    versions = silver.user_versions(Dataset(spark, data_dir).bronze)
    periods = build_validity_periods(
        versions, "user_id", ("username", "type", "site_admin")
    )
    return Warehouse(spark, warehouse_dir).gold("user_name_history").replace(periods)


def issue_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels added to or removed from each issue between loads."""
    return issues.get_label_changes(
        silver.versions(Dataset(spark, data_dir).bronze, ISSUES, "label_ids")
    )


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load's effect on the fact tables: inserted, updated, unchanged and outdated records."""
    bronze = Dataset(spark, data_dir).bronze
    return union_all(
        loads.summarize_changes(bronze, entity) for entity in (ISSUES, COMMENTS)
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 7, 1),
    max_age_days: int = 30,
) -> DataFrame:
    """Report each source file's last load time and row count change, to detect stale or shrinking extracts."""
    bronze = Dataset(spark, data_dir).bronze
    freshness_cutoff = as_of - timedelta(days=max_age_days)
    return union_all(
        loads.compute_freshness(bronze, entity, freshness_cutoff) for entity in ENTITIES
    )


def vanished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are still in the warehouse but missing from newer full extracts."""
    bronze = Dataset(spark, data_dir).bronze
    return union_all(loads.vanished_records(bronze, entity) for entity in ENTITIES)


def backlog_restatement(
    spark: SparkSession, data_dir: str, published_at: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Report how later loads restated the backlog history published at ``published_at``."""
    bronze = Dataset(spark, data_dir).bronze
    previous_snapshot, current_snapshot = (
        backlog.daily_backlog(
            silver.current(bronze_snapshot, ISSUES, *backlog.EVENT_TIMES)
        )
        for bronze_snapshot in (bronze.loaded_before(published_at), bronze)
    )
    return loads.backlog_restatement(previous_snapshot, current_snapshot)
