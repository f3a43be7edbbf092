"""Report queries over a dataset's bronze tables. Each query parses only the payload fields it selects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from issuemill.analytics import (
    backlog,
    contributors,
    discussions,
    labels,
    links,
    milestones,
    resolution,
    sketches,
)
from issuemill.analytics.rollup import build_calendar_rollup
from issuemill.enrichment.verdicts import get_latest_severities
from issuemill.models import dimensions, silver
from issuemill.models.backlog import EVENT_TIMES, daily_backlog
from issuemill.models.entities import COMMENTS, ISSUES, LABELS, MILESTONES
from issuemill.models.silver import current
from issuemill.sources.bronze import Bronze
from issuemill.sources.dataset import Dataset
from issuemill.sources.warehouse import Warehouse

REPORT_TIME = datetime(2025, 7, 1)


def backlog_by_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog time series for each repository."""
    issues = current(
        Dataset(spark, data_dir).bronze, ISSUES, "repository", *EVENT_TIMES
    )
    series = daily_backlog(issues, ["repository"])
    return series.select(
        "repository", "full_date", "issues_created", "issues_closed", "backlog"
    )


def backlog_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the month-end backlog of each label name across repositories."""
    return backlog.compute_monthly_backlog_by_label(
        _load_labelled_issues(Dataset(spark, data_dir).bronze)
    )


def open_issue_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count open issues per repository and age band, and how many of them have no comments."""
    bronze = Dataset(spark, data_dir).bronze
    issues = current(
        bronze, ISSUES, "issue_url", "repository", "created_at", "closed_at"
    )
    return backlog.compute_backlog_aging(
        issues, current(bronze, COMMENTS, "issue_url"), as_of
    )


def stale_issues(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    idle_days: int = 90,
) -> DataFrame:
    """List inactive open issues and whether each is waiting on the author or the maintainers."""
    bronze = Dataset(spark, data_dir).bronze
    issues = current(
        bronze, ISSUES, "issue_url", "repository", "user_id", "created_at", "closed_at"
    )
    comments = current(
        bronze, COMMENTS, "issue_url", "user_id", "user_type", "created_at"
    )
    return backlog.find_stale_issues(issues, comments, as_of, idle_days)


def triage_queue(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """List each repository's highest-priority open issues by classified severity and age."""
    dataset = Dataset(spark, data_dir)
    issues = current(
        dataset.bronze, ISSUES, "repository", "title", "created_at", "closed_at"
    )
    return backlog.triage_queue(
        issues, get_latest_severities(dataset.table("issues_enrich")), length
    )


def issue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each repository's daily new issue count relative to the previous four weeks."""
    return backlog.detect_spikes(
        current(Dataset(spark, data_dir).bronze, ISSUES, "repository", "created_at")
    )


def activity_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up issue and comment counts by month, quarter and year, with a grand total."""
    bronze = Dataset(spark, data_dir).bronze
    issues = current(bronze, ISSUES, "user_id", "created_at", "closed_at")
    return build_calendar_rollup(
        issues,
        current(bronze, COMMENTS, "user_id", "created_at"),
        dimensions.build_dim_dates(spark),
    )


def milestone_progress(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report each milestone's progress and how many of its issues were closed after the due date."""
    bronze = Dataset(spark, data_dir).bronze
    milestones_df = current(bronze, MILESTONES, "title", "due_on", "closed_at")
    return milestones.progress(
        milestones_df, current(bronze, ISSUES, "milestone_id", "closed_at"), as_of
    )


def milestone_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of issues created, closed and remaining for each milestone."""
    bronze = Dataset(spark, data_dir).bronze
    issues = current(bronze, ISSUES, "milestone_id", "created_at", "closed_at")
    return milestones.compute_burndown(current(bronze, MILESTONES, "due_on"), issues)


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of label names."""
    bronze = Dataset(spark, data_dir).bronze
    return labels.compute_cooccurrence(
        current(bronze, ISSUES, "label_ids"), current(bronze, LABELS, "name")
    )


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each issue's time to first response from a human other than its author."""
    bronze = Dataset(spark, data_dir).bronze
    issues = current(bronze, ISSUES, "issue_url", "user_id", "created_at")
    comments = current(
        bronze, COMMENTS, "issue_url", "user_id", "user_type", "created_at"
    )
    return discussions.get_first_responses(issues, comments)


def thread_reply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between comments and the number of speaker changes in each thread."""
    comments = current(
        Dataset(spark, data_dir).bronze, COMMENTS, "issue_url", "user_id", "created_at"
    )
    return discussions.compute_reply_gaps(comments)


def resolution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time percentiles for each label name."""
    return resolution.summarize_by_label(
        _load_labelled_issues(Dataset(spark, data_dir).bronze)
    )


def resolution_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare time to first comment and resolution time across severity levels."""
    dataset = Dataset(spark, data_dir)
    issues = current(dataset.bronze, ISSUES, "issue_url", "created_at", "closed_at")
    comments = current(dataset.bronze, COMMENTS, "issue_url", "created_at")
    return resolution.summarize_by_severity(
        issues, comments, get_latest_severities(dataset.table("issues_enrich"))
    )


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of issues still open at each age in days, treating open issues as right-censored."""
    columns = ("is_pull_request", "created_at", "closed_at", "ingestion_timestamp")
    return resolution.estimate_survival_curve(
        current(Dataset(spark, data_dir).bronze, ISSUES, *columns)
    )


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 resolution times for each creation year."""
    return resolution.estimate_quantiles_by_year(
        current(Dataset(spark, data_dir).bronze, ISSUES, "created_at", "closed_at")
    )


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's issues, comments, repositories, and first and last activity times."""
    bronze = Dataset(spark, data_dir).bronze
    issues = current(bronze, ISSUES, "user_id", "repository", "created_at")
    comments = current(
        bronze, COMMENTS, "user_id", "repository", "created_at", "issue_url"
    )
    return contributors.build_profiles(silver.users(bronze), issues, comments)


def top_commenters(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Rank each repository's top human commenters and report their share of its human-authored comments."""
    comments = current(
        Dataset(spark, data_dir).bronze, COMMENTS, "repository", "user_id", "user_type"
    )
    return contributors.top_commenters(comments, places)


def repository_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of users who account for at least half of each repository's human contributions."""
    bronze = Dataset(spark, data_dir).bronze
    issues, comments = (
        current(bronze, entity, "repository", "user_id", "user_type")
        for entity in (ISSUES, COMMENTS)
    )
    return contributors.compute_bus_factor(issues, comments)


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly cohorts of new contributors."""
    return contributors.compute_cohort_retention(
        _load_activity_events(Dataset(spark, data_dir).bronze)
    )


def rolling_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active contributor counts for each day and its trailing 7-day and 28-day windows."""
    return contributors.count_rolling_active_users(
        _load_activity_events(Dataset(spark, data_dir).bronze)
    )


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of "duplicate of" references in comments to their root issue."""
    bronze = Dataset(spark, data_dir).bronze
    comments = current(bronze, COMMENTS, "issue_url", "body", "created_at")
    return links.resolve_duplicate_roots(current(bronze, ISSUES, "issue_url"), comments)


def linked_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the issues that are connected through mentions in their bodies and comments."""
    bronze = Dataset(spark, data_dir).bronze
    return links.find_mention_components(
        *(current(bronze, entity, "issue_url", "body") for entity in (ISSUES, COMMENTS))
    )


def contributor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank on the graph linking commenters to issue authors."""
    bronze = Dataset(spark, data_dir).bronze
    return links.compute_user_pagerank(
        *(
            current(bronze, entity, "issue_url", "user_id")
            for entity in (ISSUES, COMMENTS)
        )
    )


def approx_distinct_commenters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct commenters per repository, per year and overall from persisted, mergeable sketches."""
    comments = silver.rows(
        Dataset(spark, data_dir).bronze, COMMENTS, "repository", "user_id", "created_at"
    )
    table = Warehouse(spark, warehouse_dir).gold("commenter_sketches")
    sketches.merge_sketches(table, sketches.build_commenter_sketches(comments))
    return sketches.estimate_distinct_commenters(table.read())


def approx_heavy_authors_threads(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter authors and threads in the raw comment feed."""
    comments = silver.rows(
        Dataset(spark, data_dir).bronze, COMMENTS, "user_id", "issue_url"
    )
    return sketches.find_heavy_hitters(
        comments, {"author": "user_id", "thread": "issue_url"}, share
    )


def _load_labelled_issues(bronze: Bronze) -> DataFrame:
    issues = current(bronze, ISSUES, "label_ids", "created_at", "closed_at")
    return labels.explode_label_names(issues, current(bronze, LABELS, "name"))


def _load_activity_events(bronze: Bronze) -> DataFrame:
    issues, comments = (
        current(bronze, entity, "user_id", "user_type", "created_at")
        for entity in (ISSUES, COMMENTS)
    )
    return contributors.get_activity_events(issues, comments)
