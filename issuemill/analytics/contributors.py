"""Contributor activity reports based on issues and comments.

The data can be heavily skewed towards one account, so every report first aggregates each author's rows by day, month,
thread or repository. Window functions run only on these aggregates, never on the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    months_between,
    struct,
)

from issuemill.functions.dates import utc_date, utc_month
from issuemill.operators.combine import null_safe_join, union_all
from issuemill.operators.ranking import top_per_group
from issuemill.operators.series import running_series
from issuemill.sources.scratch import materialize_with_metrics


def is_human_author() -> Column:
    """Return whether a record has a known author that is not marked as a bot."""
    return col("user_id").isNotNull() & ~col("user_type").eqNullSafe("Bot")


def get_activity_events(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``created_at`` for every human-authored issue and comment that has a timestamp."""
    records = union_all([issues, comments])
    return records.filter(is_human_author() & col("created_at").isNotNull()).select(
        "user_id", "created_at"
    )


def build_profiles(
    users: DataFrame, issues: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return each known user's issue, comment, thread and repository counts, and first and last activity times."""
    count_exprs = {
        "issues_opened": count("issue_id"),
        "comments_written": count("comment_id"),
        "threads_joined": count_distinct("issue_url"),
        "repositories": count_distinct("repository"),
    }
    totals = (
        union_all([issues.drop("issue_url"), comments])
        .groupBy("user_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("created_at").alias("first_active_at"),
            F.max("created_at").alias("last_active_at"),
        )
    )
    known_users = users.filter(col("user_id").isNotNull()).select(
        "user_id", "username", "type"
    )
    return known_users.join(totals, "user_id", "left").fillna(0, list(count_exprs))


def top_commenters(comments: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` human commenters per repository, with their share of its human-authored comments."""
    keys = ["repository"]
    counts = (
        comments.filter(is_human_author())
        .groupBy(*keys, "user_id")
        .agg(count("*").alias("comment_count"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("comment_count").alias("total"))
    top_commenters = top_per_group(
        counts, keys, [desc("comment_count"), "user_id"], top_n
    )
    running_total = F.sum("comment_count").over(
        Window.partitionBy(*keys).orderBy("place")
    )
    return null_safe_join(
        top_commenters.withColumn("so_far", running_total), totals, keys
    ).select(
        *keys,
        "place",
        "user_id",
        "comment_count",
        (col("comment_count") / col("total")).alias("share"),
        (col("so_far") / col("total")).alias("cumulative_share"),
    )


def compute_bus_factor(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the minimum number of users who account for at least half of each repository's human contributions.

    Users with the same contribution count (issues plus comments) are grouped into one tier. Since tiers have distinct
    counts, n records produce fewer than sqrt(2n) tiers, which keeps window partitions small even for large repositories.
    """
    per_user, users = col("count"), col("people")
    repo_window = Window.partitionBy("repository")
    higher_tiers_total = (
        F.sum(per_user * users).over(repo_window.orderBy(per_user.desc()))
        - per_user * users
    )
    users_needed = ceil(
        (F.sum(per_user * users).over(repo_window) / 2 - higher_tiers_total) / per_user
    )
    return (
        union_all([issues, comments])
        .filter(is_human_author())
        .groupBy("repository", "user_id")
        .count()
        .groupBy("repository", per_user)
        .agg(count("*").alias("people"))
        .withColumn("needed", greatest(least(users_needed, users), lit(0)))
        .groupBy("repository")
        .agg(
            F.sum(users).alias("contributors"),
            F.sum(per_user * users).alias("contributions"),
            F.sum("needed").alias("bus_factor"),
        )
    )


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month."""
    active_months = activity.select(
        "user_id", utc_month("created_at").alias("month")
    ).distinct()
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_users"))
        # Every user is active in their cohort month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def count_rolling_active_users(
    activity: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day, compute exact active user counts over trailing windows of ``window_sizes`` days.

    Each active day starts an interval that ends after the window size or on the user's next active day, whichever is
    earlier. A user's intervals never overlap, so a running sum of +1 at each start and -1 at each end gives the
    distinct count without exploding each event into one row per day of the window.
    """
    day = col("day")
    active_days, last_day = materialize_with_metrics(
        activity.select("user_id", utc_date("created_at").alias("day")).distinct(),
        F.max(day),
    )
    delta_cols = {size: f"change_{size}d" for size in window_sizes}

    def build_delta(
        event_date: Column, delta: int, affected_sizes: Sequence[int]
    ) -> Column:
        deltas = (
            lit(delta if size in affected_sizes else 0).alias(name)
            for size, name in delta_cols.items()
        )
        return struct(event_date.alias("full_date"), *deltas)

    end_deltas = (
        build_delta(least(date_add(day, size), "next_day"), -1, [size])
        for size in window_sizes
    )
    daily_deltas = (
        active_days.withColumn(
            "next_day", lead(day).over(Window.partitionBy("user_id").orderBy(day))
        )
        .select(inline(array(build_delta(day, 1, window_sizes), *end_deltas)))
        .filter(col("full_date") <= lit(last_day))
        .groupBy("full_date")
        .agg(*(F.sum(name).alias(name) for name in delta_cols.values()))
    )
    total_cols = {name: f"active_{size}d" for size, name in delta_cols.items()}
    return running_series(daily_deltas, [], "full_date", total_cols).select(
        "full_date", *total_cols.values()
    )
