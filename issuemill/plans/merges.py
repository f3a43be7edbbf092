"""Incremental merges into the issue and comment fact tables.

A merge reads only the bronze rows loaded after the fact table's high-water mark, so its cost scales with the size of
the load. The mark is derived from the fact table itself: an interrupted merge does not advance it, and rerunning a
completed merge is a no-op.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from issuemill.functions.dates import load_time
from issuemill.models import facts, silver
from issuemill.models.added_columns import with_added_columns
from issuemill.models.entities import COMMENTS, ISSUES, Entity
from issuemill.operators.combine import lookup_join
from issuemill.operators.ranking import greatest_per_group
from issuemill.session import run_concurrently
from issuemill.sources.bronze import BRONZE_SCHEMA, Bronze
from issuemill.sources.scratch import (
    SparseCheckpoint,
    materialize,
    materialize_with_metrics,
)
from issuemill.sources.tables import Table
from issuemill.sources.warehouse import Warehouse


class NewIssues(NamedTuple):
    """The ``current`` record of each issue loaded after the high-water ``mark``."""

    mark: datetime | None
    current: DataFrame


def fact_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.gold(f"fact_{entity.name}")


def quarantine_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the audit table for bronze rows that cannot be merged because their id is missing."""
    return warehouse.audit(
        f"{entity.name}_without_id", f"{entity.key} string, {BRONZE_SCHEMA}"
    )


def parse_new_issues(warehouse: Warehouse, bronze: Bronze) -> NewIssues:
    """Parse the unmerged issues. When running both merges over ``bronze``, pass the result to each as ``parsed``."""
    high_water_mark = fact_table(warehouse, ISSUES).high_water_mark()
    return NewIssues(
        high_water_mark,
        _read_unmerged_records(warehouse, bronze, ISSUES, facts.ISSUE_INPUTS),
    )


def merge_issues(
    warehouse: Warehouse, bronze: Bronze, parsed: NewIssues | None = None
) -> None:
    """Merge the newly loaded issues."""
    issues = (parsed or parse_new_issues(warehouse, bronze)).current
    fact_table(warehouse, ISSUES).merge(facts.build_fact_issues(issues), [ISSUES.key])


def merge_comments(
    warehouse: Warehouse, bronze: Bronze, parsed: NewIssues | None = None
) -> None:
    """Merge the newly loaded comments, resolving ``issue_id`` against the current URLs of all issues in ``bronze``.

    A comment that arrives before its issue stays orphaned until it is reloaded, or until a repair or build runs.
    """
    comments, issues = run_concurrently(
        warehouse.spark,
        partial(
            _read_unmerged_records, warehouse, bronze, COMMENTS, facts.COMMENT_INPUTS
        ),
        partial(issue_urls, warehouse, bronze, parsed),
    )
    fact_table(warehouse, COMMENTS).merge(
        facts.build_fact_comments(comments, issues), [COMMENTS.key]
    )


def issue_urls(
    warehouse: Warehouse, bronze: Bronze, parsed: NewIssues | None = None
) -> DataFrame:
    """Merge newly loaded issues into the URL lookup table and return the current ``issue_url`` of every issue.

    ``parsed`` is reused to avoid a bronze scan if its high-water mark matches the lookup table's.
    """
    table = warehouse.state("merged_issue_urls")
    columns = ("issue_url", "ingestion_timestamp")
    high_water_mark = table.high_water_mark()
    if parsed and parsed.mark == high_water_mark:
        updates = parsed.current.select(ISSUES.key, *columns)
    else:
        updates = silver.current(
            bronze.loaded_after(high_water_mark),
            ISSUES,
            *columns,
            slot=SparseCheckpoint(warehouse.spark, "tie"),
        )
    table.merge(updates, [ISSUES.key])
    return table.read()


def repair_orphans(
    warehouse: Warehouse, bronze: Bronze, issues: DataFrame
) -> DataFrame:
    """Backfill ``issue_id`` for orphaned comments that now match one of ``issues``, and return each orphan's outcome.

    The fact table does not store URLs, so they are reread from bronze, starting at the oldest load with an orphan.
    """
    fact = fact_table(warehouse, COMMENTS)
    orphans, oldest_load = materialize_with_metrics(
        fact.read(where=col("issue_id").isNull()).drop("issue_id"),
        F.min("ingestion_timestamp").cast("string"),
    )
    recent_loads = bronze.loaded_since(
        datetime.fromisoformat(oldest_load) if oldest_load else datetime.max
    )
    urls = silver.current(
        recent_loads,
        COMMENTS,
        "issue_url",
        slot=SparseCheckpoint(warehouse.spark, "tie"),
    )
    orphans_with_urls = orphans.join(urls, "comment_id", "left")
    resolved = materialize(facts.with_issue_id(orphans_with_urls, issues))
    is_repaired = col("issue_id").isNotNull()
    fact.merge(resolved.filter(is_repaired).drop("issue_url"), [COMMENTS.key])
    return resolved.select(
        "comment_id", "issue_url", "issue_id", is_repaired.alias("repaired")
    )


def merge_valid_extracts(warehouse: Warehouse, bronze: Bronze) -> DataFrame:
    """Build the issue fact table from only the extracts whose ids are all non-null and unique.

    An extract is the rows of one file in one load. Returns each extract's validation result and the number of ids it
    inserted and replaced. Extracts are validated independently, so the result of merging them sequentially, by load
    time and then file name, is computed in a fixed number of steps regardless of the number of extracts.
    """
    extract_keys = list(silver.LINEAGE)
    merge_order = ["ingestion_timestamp", "source_file"]
    id_counts = materialize(
        silver.rows(bronze, ISSUES, *extract_keys, "issue_id")
        .groupBy(*extract_keys, "issue_id")
        .count()
    )
    has_id = col("issue_id").isNotNull()
    validation = materialize(
        id_counts.groupBy(*extract_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(has_id, 0).otherwise(col("count"))).alias("null_keys"),
            count_if(has_id & (col("count") > 1)).alias("repeated_keys"),
        )
        .withColumn("accepted", col("null_keys") + col("repeated_keys") == 0)
    )
    accepted = validation.filter("accepted").select(*extract_keys)

    valid_bronze = Bronze(
        lambda entity: lookup_join(
            bronze.table(entity), accepted, extract_keys, "left_semi"
        )
    )
    evolved = with_added_columns(warehouse, ISSUES)
    issues = silver.rows(valid_bronze, evolved, *facts.ISSUE_INPUTS, *evolved.added)
    latest_issues = greatest_per_group(
        issues, ["issue_id"], merge_order, issues.drop("issue_id").columns
    )
    fact_table(warehouse, ISSUES).replace(facts.build_fact_issues(latest_issues))

    insert_counts = (
        lookup_join(id_counts, accepted, extract_keys, "left_semi")
        .groupBy("issue_id")
        .agg(F.min(struct(*merge_order)).alias("first"))
        .groupBy(*(f"first.{name}" for name in extract_keys))
        .agg(count("*").alias("inserted"))
    )
    replaced = when(col("accepted"), col("row_count") - col("inserted")).otherwise(0)
    return (
        validation.join(insert_counts, extract_keys, "left")
        .fillna(0, "inserted")
        .withColumn("replaced", replaced)
    )


def _read_unmerged_records(
    warehouse: Warehouse, bronze: Bronze, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Return the current records loaded after the fact table's high-water mark, including any added columns.

    Also quarantines rows with a missing id. The quarantine table has its own high-water mark to prevent duplicates.
    """
    entity, quarantine = with_added_columns(warehouse, entity), quarantine_table(
        warehouse, entity
    )
    new_loads = bronze.loaded_after(fact_table(warehouse, entity).high_water_mark())
    current, missing_id_rows = silver.split_current_and_missing_id(
        new_loads, entity, *columns, *entity.added
    )
    quarantine.append(
        missing_id_rows.filter(
            col("ingestion_timestamp")
            > load_time(quarantine.high_water_mark() or datetime.min)
        )
    )
    return current
