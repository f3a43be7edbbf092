"""Streaming comment volume and discussion sessions, deduplicating the comments that each extract redelivers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from issuemill.functions.dates import DAY_MICROS, utc_date, utc_hour
from issuemill.models import silver
from issuemill.models.entities import COMMENTS
from issuemill.operators.combine import union_all
from issuemill.operators.sequences import merge_sessions
from issuemill.sources.bronze import Bronze
from issuemill.sources.tables import Table
from issuemill.sources.warehouse import Warehouse
from issuemill.streaming import runner

_HOURLY_KEYS = ["repository", "window_start"]


def volume_table(warehouse: Warehouse) -> Table:
    schema = "repository string, window_start timestamp, comment_count bigint, first_loaded_at timestamp_ntz"
    return warehouse.gold("comment_volume", schema)


def sessions_table(warehouse: Warehouse) -> Table:
    schema = "issue_url string, session_start timestamp, session_end timestamp, comment_count bigint"
    return warehouse.gold("discussion_sessions", schema)


def start_volume(
    warehouse: Warehouse, bronze: Bronze, every: str | None = None
) -> StreamingQuery:
    """Count distinct comments per repository in hourly tumbling windows."""
    comments = silver.rows(
        bronze,
        COMMENTS,
        "comment_id",
        "created_at",
        "repository",
        "ingestion_timestamp",
    )
    windowed_df = comments.dropna(subset=["comment_id", "created_at"]).withColumn(
        "window_start", utc_hour("created_at")
    )
    deduped_df = runner.deduplicate_events(
        windowed_df,
        [*_HOURLY_KEYS, "comment_id"],
        F.min("ingestion_timestamp").alias("first_loaded_at"),
    )
    sink = runner.with_materialized_batch(
        warehouse, partial(_merge_volume, volume_table(warehouse))
    )
    return runner.start(warehouse, "comment_volume", deduped_df, sink, every)


def start_sessions(
    warehouse: Warehouse, bronze: Bronze, every: str | None = None
) -> StreamingQuery:
    """Sessionize each issue's comments, ending a session after more than 24 hours of inactivity.

    Spark's session windows would shuffle all of an issue's comments to one task and emit nothing until the watermark
    has passed.
    """
    dedup_keys = ["comment_id", "issue_url", "created_at"]
    deduped_df = runner.deduplicate_events(
        silver.rows(bronze, COMMENTS, *dedup_keys).dropna(), dedup_keys
    )
    sink = runner.with_materialized_batch(
        warehouse, partial(_extend_sessions, sessions_table(warehouse))
    )
    return runner.start(warehouse, "discussion_sessions", deduped_df, sink, every)


def _merge_volume(table: Table, seen: DataFrame, label: str) -> None:
    increments = seen.select(
        *_HOURLY_KEYS,
        col("is_new").cast("bigint").alias("comment_count"),
        "first_loaded_at"
    )
    hourly_counts = (
        union_all(
            [
                increments,
                table.read_matching(increments.select(*_HOURLY_KEYS).distinct()),
            ]
        )
        .groupBy(*_HOURLY_KEYS)
        .agg(
            F.sum("comment_count").alias("comment_count"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
    )
    table.merge(hourly_counts, _HOURLY_KEYS, label)


def _extend_sessions(table: Table, seen: DataFrame, label: str) -> None:
    """Merge new comments into the existing sessions.

    Same-day comments always fall within the session gap, so they are pre-aggregated per issue and day before sorting.
    """
    daily_intervals = (
        seen.filter("is_new")
        .groupBy("issue_url", utc_date("created_at").alias("day"))
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            count("*").alias("comment_count"),
        )
    )
    existing_sessions = table.read_matching(daily_intervals.select("issue_url"))
    sessions = merge_sessions(
        union_all([daily_intervals, existing_sessions]),
        ["issue_url"],
        DAY_MICROS,
        "comment_count",
    )
    table.merge(sessions, ["issue_url"], label)
