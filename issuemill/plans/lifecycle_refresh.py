"""Incrementally refresh the lifecycle mart by recomputing only the issues affected by a load.

The job keeps the few typed issue, comment and label columns that the mart needs in state tables, so a refresh only
parses the new load.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    equal_null,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from issuemill.models import lifecycle, silver
from issuemill.models.entities import COMMENTS, ISSUES, LABELS, Entity
from issuemill.operators.combine import lookup_join, union_all, upsert
from issuemill.session import run_concurrently
from issuemill.sources.bronze import Bronze
from issuemill.sources.scratch import materialize
from issuemill.sources.tables import Table
from issuemill.sources.warehouse import Warehouse

_INPUTS = (
    (ISSUES, lifecycle.ISSUE_INPUTS),
    (COMMENTS, lifecycle.COMMENT_INPUTS),
    (LABELS, lifecycle.LABEL_INPUTS),
)


class _IncrementalInput(NamedTuple):
    """An entity's records as of the last refresh, and those loaded since."""

    table: Table
    key: str
    stored: DataFrame
    loaded: DataFrame

    def present(self) -> DataFrame:
        return upsert(self.stored, self.loaded, [self.key])

    def differences(self) -> DataFrame:
        """Return the old and new version of each changed record, ignoring ``ingestion_timestamp``."""
        values = struct(*self.loaded.drop("ingestion_timestamp").columns)
        old = self.stored.select(self.key, values.alias("old"))
        new = self.loaded.select(self.key, values.alias("new"))
        changed = new.join(old, self.key, "left").filter(~equal_null("old", "new"))
        return changed.select(inline(array_compact(array("old", "new"))))


def refresh_lifecycle(warehouse: Warehouse, bronze: Bronze) -> DataFrame:
    """Refresh the mart and return the changed rows, marked ``inserted`` or ``updated``.

    The mart is merged before the state tables, so rerunning an interrupted refresh reprocesses the same input.
    """
    spark = warehouse.spark
    mart = warehouse.gold("mart_issue_lifecycle")
    inputs = run_concurrently(
        spark, *(partial(_read_input, warehouse, bronze, *spec) for spec in _INPUTS)
    )
    if mart.exists():
        changes = materialize(
            _changed_rows(_recompute_affected_issues(*inputs), mart.read())
        )
        mart.merge(changes.drop("change"), ["issue_id"])
    else:
        full_mart = lifecycle.build_lifecycle_from_records(
            *(source.present() for source in inputs)
        )
        changes = mart.replace(full_mart).withColumn("change", lit("inserted"))
    run_concurrently(
        spark,
        *(
            partial(source.table.merge, source.loaded, [source.key])
            for source in inputs
        ),
    )
    return changes


def _read_input(
    warehouse: Warehouse, bronze: Bronze, entity: Entity, columns: tuple[str, ...]
) -> _IncrementalInput:
    table = warehouse.state(f"lifecycle_{entity.name}")
    new_loads = bronze.loaded_after(table.high_water_mark())
    loaded = silver.current(new_loads, entity, *columns, "ingestion_timestamp")
    return _IncrementalInput(
        table, entity.key, table.read() if table.exists() else loaded.limit(0), loaded
    )


def _recompute_affected_issues(
    issues: _IncrementalInput, comments: _IncrementalInput, labels: _IncrementalInput
) -> DataFrame:
    """Recompute the mart rows for issues whose own record, labels or comments changed.

    Issues that share a URL are recomputed together, because a change can reassign comments from one to another.
    """
    current_issues = issues.present()
    issue_labels = current_issues.select(
        "issue_id", "issue_url", explode("label_ids").alias("label_id")
    )
    label_changes = lookup_join(
        issue_labels, labels.differences().select("label_id"), "label_id", "left_semi"
    )
    # An issue without a URL has no comments, so it is keyed by id and recomputed independently.
    join_key = coalesce(
        concat(lit("url "), "issue_url"), concat(lit("id "), "issue_id")
    ).alias("unit")
    affected_keys = materialize(
        union_all([issues.differences(), label_changes, comments.differences()])
        .select(join_key)
        .distinct()
    )
    current_comments = comments.present().withColumn(
        "issue_id", lit(None).cast("string")
    )
    return lifecycle.build_lifecycle_from_records(
        materialize(
            lookup_join(
                current_issues.select("*", join_key), affected_keys, "unit", "left_semi"
            )
        ),
        lookup_join(
            current_comments.select("*", join_key), affected_keys, "unit", "left_semi"
        ),
        labels.present(),
    )


def _changed_rows(recomputed: DataFrame, existing: DataFrame) -> DataFrame:
    row_struct = struct(*recomputed.columns)
    return (
        recomputed.join(
            existing.select("issue_id", row_struct.alias("stored")), "issue_id", "left"
        )
        .filter(~equal_null(row_struct, "stored"))
        .select(
            *recomputed.columns,
            when(isnull("stored"), "inserted").otherwise("updated").alias("change"),
        )
    )
