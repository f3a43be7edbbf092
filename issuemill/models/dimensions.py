"""Star schema dimensions. Users, labels and the issue-label bridge come directly from the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayname,
    dayofmonth,
    last_day,
    lit,
    month,
    monthname,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

from issuemill.functions.dates import CALENDAR, Calendar, date_key, date_keys
from issuemill.models.entities import LABELS, MILESTONES
from issuemill.models.silver import LINEAGE

LABEL_INPUTS = (*LABELS.published, *LINEAGE)
MILESTONE_INPUTS = (*MILESTONES.published, *LINEAGE)
MILESTONE_EVENTS = {
    "created": "created_at",
    "updated": "updated_at",
    "closed": "closed_at",
    "due": "due_on",
}


def build_dim_dates(spark: SparkSession, calendar: Calendar = CALENDAR) -> DataFrame:
    """Build the date dimension with one row per calendar day. Weeks and weekdays follow ISO 8601, so Monday is 1."""
    day_count = (calendar.last_day - calendar.first_day).days + 1
    dates_df = spark.range(0, day_count, numPartitions=1).select(
        date_add(lit(calendar.first_day), col("id").cast("int")).alias("full_date")
    )
    day = col("full_date")
    day_of_week = weekday(day) + 1
    quarter_start = trunc(day, "quarter")
    return dates_df.select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        monthname(day).alias("month_name"),
        weekofyear(day).alias("week_of_year"),
        dayofmonth(day).alias("day"),
        day_of_week.alias("day_of_week"),
        dayname(day).alias("day_name"),
        (day_of_week >= 6).alias("is_weekend"),
        trunc(day, "month").alias("month_start_date"),
        last_day(day).alias("month_end_date"),
        quarter_start.alias("quarter_start_date"),
        last_day(add_months(quarter_start, 2)).alias("quarter_end_date"),
    )


def build_dim_milestones(milestones: DataFrame) -> DataFrame:
    """Build the milestone dimension from current ``MILESTONE_INPUTS``, replacing ``closed_at`` with its date key."""
    return milestones.select(
        *MILESTONES.published, *date_keys(**MILESTONE_EVENTS), *LINEAGE
    ).drop("closed_at")
