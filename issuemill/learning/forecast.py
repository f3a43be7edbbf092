"""Forecast each repository's weekly issue inflow with a linear trend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from issuemill.functions.dates import utc_date


def forecast_inflow(
    issues: DataFrame, first_monday: date, fitted_weeks: int, forecast_weeks: int
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` issue counts for each forecast week after the training period.

    All repositories share the same week indices, so least squares needs only two aggregates per repository: the issue
    count and the sum of mean-centered week indices. Empty weeks affect neither, so one aggregation fits every trend.
    """
    week = col("week")
    mean_week = (fitted_weeks - 1) / 2
    sum_of_squares = fitted_weeks * (fitted_weeks**2 - 1) / 12
    forecast_range = range(fitted_weeks, fitted_weeks + forecast_weeks)
    trend = col("fitted_issues") / fitted_weeks + col("moment") / sum_of_squares * (
        week - mean_week
    )
    return (
        issues.withColumn(
            "week", floor(datediff(utc_date("created_at"), lit(first_monday)) / 7)
        )
        .filter((week >= 0) & (week < forecast_range.stop))
        .groupBy("repository")
        .agg(
            count_if(week < fitted_weeks).alias("fitted_issues"),
            F.sum(when(week < fitted_weeks, week - mean_week)).alias("moment"),
            array(
                *(count_if(week == week_index) for week_index in forecast_range)
            ).alias("actuals"),
        )
        .filter(col("fitted_issues") > 0)
        .select(
            "*",
            explode(map_from_arrays(lit(list(forecast_range)), "actuals")).alias(
                "week", "actual"
            ),
        )
        .select(
            "repository",
            date_add(lit(first_monday), week * 7).alias("week_start"),
            F.round(greatest(trend, lit(0.0)), 6).alias("forecast"),
            "actual",
        )
    )
