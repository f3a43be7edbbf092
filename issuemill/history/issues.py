"""Issue changes between loads. Every function takes a versions DataFrame with one row per issue and load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    col,
    create_map,
    explode,
    lag,
    last,
    lit,
    struct,
    when,
)

from issuemill.history.periods import load_order_window


def get_label_changes(versions: DataFrame) -> DataFrame:
    """Return one row per ``added`` or ``removed`` label. Versions with a null label list are ignored."""
    current_ids = col("label_ids")
    previous_ids = col("label_ids_before")
    changes = create_map(
        lit("added"),
        array_except(current_ids, previous_ids),
        lit("removed"),
        array_except(previous_ids, current_ids),
    )
    return (
        versions.filter(current_ids.isNotNull())
        .withColumn(
            "label_ids_before", lag(current_ids).over(load_order_window("issue_id"))
        )
        .select(
            "issue_id",
            "ingestion_timestamp",
            explode(changes).alias("change", "changed_ids"),
        )
        .select(
            "issue_id",
            "ingestion_timestamp",
            explode("changed_ids").alias("label_id"),
            "change",
        )
        .filter(col("label_id").isNotNull())
    )


def with_transitions(versions: DataFrame) -> DataFrame:
    """Add ``transition`` (``closed``, ``reopened`` or null) and the time the previous state was last observed.

    Versions in any state other than open or closed are kept, but neither start nor end a transition.
    """
    is_known_state = col("state").isin("open", "closed")
    preceding_window = load_order_window("issue_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous = last(
        when(is_known_state, struct("state", "ingestion_timestamp")), ignorenulls=True
    ).over(preceding_window)
    transition_type = when(col("state") == "closed", "closed").otherwise("reopened")
    return versions.withColumn("previous", previous).select(
        *versions.columns,
        when(
            is_known_state & (col("state") != col("previous.state")), transition_type
        ).alias("transition"),
        col("previous.ingestion_timestamp").alias("previous_observed_at"),
    )
