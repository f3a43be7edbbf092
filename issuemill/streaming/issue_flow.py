"""Streaming jobs that maintain the daily backlog and issue close and reopen events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from issuemill.history.issues import with_transitions
from issuemill.models import backlog, silver
from issuemill.models.entities import ISSUES
from issuemill.operators.combine import union_all, upsert
from issuemill.sources.bronze import BronzeStream
from issuemill.sources.tables import Table
from issuemill.sources.warehouse import Warehouse
from issuemill.streaming import runner

_EVENT_TIMES_SCHEMA = (
    "issue_id string, created_at timestamp, updated_at timestamp, closed_at timestamp"
)
_COUNTS_SCHEMA = (
    "full_date date, issues_created bigint, issues_updated bigint, issues_closed bigint"
)
_VERSIONS_SCHEMA = (
    "issue_id string, ingestion_timestamp timestamp_ntz, state string, closed_at timestamp, transition string,"
    " previous_observed_at timestamp_ntz"
)


def start_backlog(
    warehouse: Warehouse, bronze: BronzeStream, every: str | None = None
) -> StreamingQuery:
    """Maintain ``mart_backlog_daily``. Each micro-batch retracts its issues' previous counts and adds the new ones."""
    selector = silver.LatestRecordSelector(ISSUES, backlog.EVENT_TIMES)
    return runner.start_latest(
        warehouse,
        "backlog",
        bronze,
        selector,
        partial(_update_backlog_counts, warehouse),
        every,
    )


def start_transitions(
    warehouse: Warehouse, bronze: BronzeStream, every: str | None = None
) -> StreamingQuery:
    """Maintain each issue's version history and state transitions.

    A late-arriving version can fall between two existing ones and shift or invalidate a transition, so all of an
    issue's versions (one per load) are rewritten together.
    """
    selector = silver.LatestRecordSelector(
        ISSUES, ["state", "closed_at"], per_load=True
    )
    sink = partial(_recompute_transitions, warehouse)
    return runner.start_latest(warehouse, "transitions", bronze, selector, sink, every)


def read_transitions(warehouse: Warehouse) -> DataFrame:
    """Read the stored close and reopen events."""
    events = _versions(warehouse).read().filter(col("transition").isNotNull())
    observed_at = col("ingestion_timestamp").alias("observed_at")
    return events.select(
        "issue_id", observed_at, "transition", "previous_observed_at", "closed_at"
    )


def _update_backlog_counts(warehouse: Warehouse, issues: DataFrame, label: str) -> None:
    """Apply a micro-batch to the daily counts and rebuild the backlog mart.

    Counts are committed before the event times they derive from, so a replay can still retract the previous events.
    """
    event_times_table = warehouse.state("counted_issues", _EVENT_TIMES_SCHEMA)
    counts_table = warehouse.state("daily_counts", _COUNTS_SCHEMA)
    retractions = backlog.explode_issue_events(
        event_times_table.read_matching(issues.select("issue_id")), weight=-1
    )
    totals = backlog.count_events(
        union_all(
            [counts_table.read(), retractions, backlog.explode_issue_events(issues)]
        )
    )
    nonzero_counts = counts_table.replace(
        totals.filter(greatest(*backlog.EVENT_COUNTS) > 0), label
    )
    warehouse.gold("mart_backlog_daily").replace(
        backlog.backlog_from_counts(nonzero_counts), label
    )
    event_times_table.merge(issues, ["issue_id"], label)


def _recompute_transitions(
    warehouse: Warehouse, arrived: DataFrame, label: str
) -> None:
    table = _versions(warehouse)
    existing_versions = table.read_matching(arrived.select("issue_id")).select(
        *arrived.columns
    )
    table.merge(
        with_transitions(
            upsert(existing_versions, arrived, ["issue_id", "ingestion_timestamp"])
        ),
        ["issue_id"],
        label,
    )


def _versions(warehouse: Warehouse) -> Table:
    return warehouse.state("issue_versions", _VERSIONS_SCHEMA)
