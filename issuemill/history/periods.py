"""Validity periods for slowly changing dimensions (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, struct


def load_order_window(key: str) -> WindowSpec:
    """Return a window over a key's versions in load order. Versions have one row per load despite bronze duplicates."""
    return Window.partitionBy(key).orderBy("ingestion_timestamp")


def build_validity_periods(
    versions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per contiguous period of unchanged ``tracked_columns``. The latest has a null ``valid_to``."""
    tracked_values = struct(*tracked_columns)
    return (
        versions.withColumn(
            "is_change",
            ~tracked_values.eqNullSafe(
                lag(tracked_values).over(load_order_window(key))
            ),
        )
        .filter("is_change")
        .select(
            key,
            col("ingestion_timestamp").alias("valid_from"),
            lead("ingestion_timestamp").over(load_order_window(key)).alias("valid_to"),
            *tracked_columns,
        )
    )
