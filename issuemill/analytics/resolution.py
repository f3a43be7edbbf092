"""Issue resolution time metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    percentile_approx,
    product,
    try_divide,
    when,
    year,
)

from issuemill.functions.dates import (
    DAY_SECONDS,
    full_days_between,
    seconds_to_days,
    seconds_to_hours,
    load_time_to_timestamp,
    seconds_between,
    utc_date,
)
from issuemill.models.facts import with_comment_aggregates
from issuemill.operators.combine import null_safe_join
from issuemill.operators.quantiles import exact_quantiles
from issuemill.sources.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def summarize_by_label(labelled_issues: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of resolution time in days per ``label_name``."""
    keys = ["label_name"]
    histogram = materialize(
        labelled_issues.groupBy(*keys, _resolution_seconds().alias("value")).agg(
            count("*").alias("frequency")
        )
    )
    resolved_count = F.sum(when(col("value").isNull(), 0).otherwise(col("frequency")))
    total_seconds = F.sum(col("value").cast("decimal(18,0)") * col("frequency")).cast(
        "double"
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("issue_count"),
        resolved_count.alias("resolved_count"),
        (try_divide(total_seconds, resolved_count) / DAY_SECONDS).alias("mean_days"),
    )
    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    return totals.join(
        exact_quantiles(histogram, keys, quantiles, lambda value: value / DAY_SECONDS),
        keys,
        "left",
    )


def summarize_by_severity(
    issues: DataFrame, comments: DataFrame, severities: DataFrame
) -> DataFrame:
    """Summarize issues by severity and creation year.

    Reports issue counts, mean comments per issue, and median times to first comment and to resolution.
    """
    keys = ["severity", "created_year"]
    durations = create_map(
        lit("answer"),
        seconds_between("created_at", "first_comment_at"),
        lit("close"),
        _resolution_seconds(),
    )
    histogram = materialize(
        with_comment_aggregates(
            issues, comments, F.min("created_at").alias("first_comment_at")
        )
        .join(severities, "issue_id", "left")
        .fillna("unclassified", "severity")
        .select("*", _created_year(), explode(durations).alias("until", "value"))
        .groupBy(*keys, "until", "value")
        .agg(
            count("*").alias("frequency"),
            count("closed_at").alias("closed_count"),
            F.sum("comment_count").alias("comment_count"),
        )
    )
    is_resolution = col("until") == "close"
    totals = (
        histogram.filter(is_resolution)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("issue_count"),
            F.sum("closed_count").alias("closed_count"),
            (F.sum("comment_count") / F.sum("frequency")).alias("mean_comments"),
        )
    )

    def to_report_units(seconds: Column) -> Column:
        return when(is_resolution, seconds_to_days(seconds)).otherwise(
            seconds_to_hours(seconds)
        )

    medians = (
        exact_quantiles(histogram, [*keys, "until"], {"median": 0.5}, to_report_units)
        .groupBy(*keys)
        .agg(
            F.max(when(~is_resolution, col("median"))).alias(
                "median_hours_to_first_comment"
            ),
            F.max(when(is_resolution, col("median"))).alias("median_resolution_days"),
        )
    )
    return null_safe_join(totals, medians, keys, "left")


def estimate_quantiles_by_year(issues: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times in seconds per creation year, using fixed-size mergeable sketches."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = percentile_approx(
        _resolution_seconds(), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        issues.filter(_resolution_seconds().isNotNull())
        .groupBy(_created_year())
        .agg(
            count("*").alias("resolved_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_survival_curve(issues: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates of the share still open by age in days, separately for issues and pull requests.

    Open issues are right-censored at their ingestion time and leave the risk set after that age.
    """
    end_time = coalesce("closed_at", load_time_to_timestamp("ingestion_timestamp"))
    kind = when(col("is_pull_request"), "pull_request").otherwise("issue")
    kind_window = Window.partitionBy("kind")
    conditional_survival = 1 - col("closed_count") / col("at_risk")
    return (
        issues.filter(end_time >= col("created_at"))
        .groupBy(
            kind.alias("kind"),
            full_days_between("created_at", end_time).alias("age_days"),
        )
        .agg(count("*").alias("ended"), count("closed_at").alias("closed_count"))
        .withColumn(
            "at_risk", F.sum("ended").over(kind_window.orderBy(desc("age_days")))
        )
        .select(
            "kind",
            "age_days",
            "at_risk",
            "closed_count",
            (col("ended") - col("closed_count")).alias("censored_count"),
            product(conditional_survival)
            .over(kind_window.orderBy("age_days"))
            .alias("open_share"),
        )
    )


def _resolution_seconds() -> Column:
    return seconds_between("created_at", "closed_at")


def _created_year() -> Column:
    return year(utc_date("created_at")).alias("created_year")
