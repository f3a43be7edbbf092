"""Response time and reply gap metrics for issue comment threads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, lag, median, struct

from issuemill.analytics.contributors import is_human_author
from issuemill.functions.dates import seconds_between
from issuemill.models.facts import deduplicate_issues_by_url
from issuemill.operators.combine import lookup_join, union_all
from issuemill.operators.quantiles import exact_quantiles
from issuemill.operators.sequences import with_previous
from issuemill.sources.scratch import materialize, materialize_with_metrics

# Threads with more comments than this are split across tasks and sorted in parallel.
LONG_THREAD_THRESHOLD = 20_000

_THREAD_KEYS = ["issue_url"]
_COMMENT_ORDER_COLUMNS = ["created_at", "comment_id"]
_TURN_COLUMNS = ["created_at", "user_id"]


def get_first_responses(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each issue's first comment by a human other than its author, with the response time.

    ``issues`` is scanned twice.
    """
    issue_info = issues.select(
        "issue_id", "issue_url", struct("user_id", "created_at").alias("opening")
    )
    is_response = ~equal_null("user_id", "opening.user_id") & (
        col("created_at") >= col("opening.created_at")
    )
    first_responses = (
        lookup_join(
            comments.filter(is_human_author()),
            deduplicate_issues_by_url(issue_info, "opening"),
            "issue_url",
            "inner",
        )
        .filter(is_response)
        .groupBy("issue_id")
        .agg(F.min(struct("created_at", "comment_id", "user_id")).alias("response"))
    )
    return issues.join(first_responses, "issue_id", "left").select(
        "issue_id",
        "response.comment_id",
        col("response.user_id").alias("responder_id"),
        col("response.created_at").alias("responded_at"),
        seconds_between("created_at", "response.created_at").alias("wait_seconds"),
    )


def compute_reply_gaps(
    comments: DataFrame, long_thread: int = LONG_THREAD_THRESHOLD
) -> DataFrame:
    """Compute each thread's comment count, speaker changes, and maximum and median gap between comments.

    Short threads need one shuffle. The few long threads need several, so that no single task holds an entire one.
    """
    valid_comments = materialize(comments.dropna(subset=[*_THREAD_KEYS, "created_at"]))
    sizes = valid_comments.groupBy(*_THREAD_KEYS).count()
    long_threads, long_count = materialize_with_metrics(
        sizes.filter(col("count") > long_thread), count("*")
    )
    if not long_count:
        return _compute_short_thread_stats(valid_comments)
    short, long = (
        lookup_join(valid_comments, long_threads, _THREAD_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    return union_all(
        [_compute_short_thread_stats(short), _compute_long_thread_stats(long)]
    )


def _compute_short_thread_stats(comments: DataFrame) -> DataFrame:
    previous = lag(struct(*_TURN_COLUMNS)).over(
        Window.partitionBy(*_THREAD_KEYS).orderBy(*_COMMENT_ORDER_COLUMNS)
    )
    return (
        comments.withColumn("previous", previous)
        .groupBy(*_THREAD_KEYS)
        .agg(
            count("*").alias("comment_count"),
            count_if(_is_speaker_change()).alias("speaker_changes"),
            F.max(_gap_seconds()).alias("longest_gap_seconds"),
            median(_gap_seconds()).alias("median_gap_seconds"),
        )
    )


def _compute_long_thread_stats(comments: DataFrame) -> DataFrame:
    histogram = materialize(
        with_previous(comments, _THREAD_KEYS, _COMMENT_ORDER_COLUMNS, _TURN_COLUMNS)
        .groupBy(*_THREAD_KEYS, _gap_seconds().alias("value"))
        .agg(
            count("*").alias("frequency"),
            count_if(_is_speaker_change()).alias("speaker_changes"),
        )
    )
    totals = histogram.groupBy(*_THREAD_KEYS).agg(
        F.sum("frequency").alias("comment_count"),
        F.sum("speaker_changes").alias("speaker_changes"),
        F.max("value").alias("longest_gap_seconds"),
    )
    return totals.join(
        exact_quantiles(histogram, _THREAD_KEYS, {"median_gap_seconds": 0.5}),
        _THREAD_KEYS,
        "left",
    )


def _gap_seconds() -> Column:
    return seconds_between("previous.created_at", "created_at")


def _is_speaker_change() -> Column:
    return col("previous").isNotNull() & ~equal_null("user_id", "previous.user_id")
