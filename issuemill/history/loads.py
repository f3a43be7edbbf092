"""Load auditing: change counts, source freshness, missing records and backlog restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from issuemill.functions.dates import load_time
from issuemill.history.periods import load_order_window
from issuemill.models import silver
from issuemill.models.entities import Entity
from issuemill.operators.combine import lookup_join
from issuemill.sources.bronze import Bronze

_CHANGE_TYPES = ("inserted", "newer", "unchanged", "outdated")


def summarize_changes(bronze: Bronze, entity: Entity) -> DataFrame:
    """Count each load's records as inserted, or as newer, unchanged or outdated relative to their previous version."""
    versions = (
        silver.rows(bronze, entity, entity.key, "ingestion_timestamp", "updated_at")
        .groupBy(entity.key, "ingestion_timestamp")
        .agg(F.max("updated_at").alias("updated_at"), count("*").alias("copies"))
    )
    # Wrap in a struct for null-safe comparison: a null timestamp sorts first and equals another null.
    updated_at = struct("updated_at")
    previous_updated_at = lag(updated_at).over(load_order_window(entity.key))
    change_type = (
        when(col(entity.key).isNull(), "no_id")
        .when(col("age_before").isNull(), "inserted")
        .when(updated_at > col("age_before"), "newer")
        .when(updated_at < col("age_before"), "outdated")
        .otherwise("unchanged")
    )
    return (
        versions.withColumn("age_before", previous_updated_at)
        .withColumn("effect", change_type)
        .groupBy(lit(entity.name).alias("entity"), "ingestion_timestamp")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(col("effect") == "no_id", col("copies")).otherwise(0)).alias(
                "null_ids"
            ),
            *(count_if(col("effect") == name).alias(name) for name in _CHANGE_TYPES),
        )
        .withColumn("fact_rows", F.sum("inserted").over(load_order_window("entity")))
    )


def compute_freshness(
    bronze: Bronze, entity: Entity, freshness_cutoff: datetime
) -> DataFrame:
    """Return each source file's last load time, latest and previous row counts, and staleness flag.

    Only the lineage columns are read.
    """
    row_counts = bronze.table(entity.name).groupBy(*silver.LINEAGE).count()
    return (
        row_counts.withColumn(
            "count_before", lag("count").over(load_order_window("source_file"))
        )
        .groupBy("source_file")
        .agg(
            count("*").alias("load_count"),
            F.max("ingestion_timestamp").alias("last_loaded_at"),
            max_by("count", "ingestion_timestamp").alias("last_rows"),
            max_by("count_before", "ingestion_timestamp").alias("previous_rows"),
        )
        .withColumn("is_stale", col("last_loaded_at") < load_time(freshness_cutoff))
        .select(lit(entity.name).alias("entity"), "*")
    )


def vanished_records(bronze: Bronze, entity: Entity) -> DataFrame:
    """Find current records missing from later loads of their file. Merges never delete, so fact tables retain them."""
    latest_first_window = Window.partitionBy("source_file").orderBy(
        desc("ingestion_timestamp")
    )
    superseded_loads = (
        bronze.table(entity.name)
        .select(*silver.LINEAGE)
        .distinct()
        .withColumns(
            {
                "missing_since": lag("ingestion_timestamp").over(latest_first_window),
                "loads_missed": row_number().over(latest_first_window).cast("bigint")
                - 1,
            }
        )
        .filter(col("missing_since").isNotNull())
    )
    return lookup_join(
        silver.current(bronze, entity, *silver.LINEAGE),
        superseded_loads,
        silver.LINEAGE,
        "inner",
    ).select(
        lit(entity.name).alias("entity"),
        col(entity.key).alias("record_id"),
        "source_file",
        col("ingestion_timestamp").alias("last_seen_at"),
        "missing_since",
        "loads_missed",
    )


def backlog_restatement(
    previous_snapshot: DataFrame, current_snapshot: DataFrame
) -> DataFrame:
    """Compute the differences between two daily backlog snapshots for the dates present in both."""
    measures = {
        "created": "issues_created",
        "closed": "issues_closed",
        "backlog": "backlog",
    }
    return (
        previous_snapshot.alias("then")
        .join(current_snapshot.alias("now"), "full_date")
        .select(
            "full_date",
            col("then.backlog").alias("backlog_then"),
            col("now.backlog").alias("backlog_now"),
            *(
                (col(f"now.{column}") - col(f"then.{column}")).alias(
                    f"{name}_difference"
                )
                for name, column in measures.items()
            ),
        )
    )
