"""Backfill late-arriving loads into an existing warehouse and audit the resulting changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from issuemill.operators.combine import union_all
from issuemill.plans.build import build
from issuemill.quality.star_schema import QualityReport
from issuemill.sources.bronze import Bronze
from issuemill.sources.warehouse import Warehouse

RECORD_KEYS = {
    "fact_issues": "issue_id",
    "fact_comments": "comment_id",
    "dim_users": "user_id",
    "dim_labels": "label_id",
    "dim_milestones": "milestone_id",
    "dim_issues_labels": "issue_id",
    "mart_backlog_daily": "date_key",
    "mart_issue_lifecycle": "issue_id",
}

_MICROSECOND_TIMESTAMP_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


class BackfillResult(NamedTuple):
    """The change log and quality report of a backfill.

    ``changes`` lists the ``table_name`` and ``record_key`` of each ``inserted``, ``updated`` or ``deleted`` record.
    """

    changes: DataFrame
    checks: QualityReport


def backfill(warehouse: Warehouse, bronze: Bronze) -> BackfillResult:
    """Load all ``bronze`` data missing from the warehouse, regardless of age, and write the changes to an audit table.

    A build retains the previous table versions, so they can be compared afterwards. The comparison shuffles only keys
    and row hashes. For tables updated only by a merge, just the merged rows are compared with the old ones: a merge
    never deletes, so all other keys are unchanged.
    """
    tables = {name: warehouse.gold(name) for name in RECORD_KEYS}
    versions = {name: table.version() for name, table in tables.items()}
    before = _row_hashes(
        {name: table.read() for name, table in tables.items()}
    ).withColumn("is_new", lit(False))
    checks = build(warehouse, bronze)
    deltas = {
        name: table.merged_since(versions[name]) for name, table in tables.items()
    }
    merged = {name: delta for name, delta in deltas.items() if delta is not None}
    replaced = {
        name: table.read() for name, table in tables.items() if name not in merged
    }
    after = _row_hashes(merged | replaced).withColumn("is_new", lit(True))
    change_if_missing = when(col("table_name").isin(*replaced), "deleted")
    change_type = (
        when(F.sum("old") == 0, "inserted")
        .when(F.sum("new") == 0, change_if_missing)
        .otherwise("updated")
    )
    changes = (
        before.union(after)
        .groupBy("table_name", "record_key", "digest")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("table_name", "record_key")
        .agg(when(bool_or(col("old") != col("new")), change_type).alias("change"))
        .dropna(subset="change")
    )
    return BackfillResult(warehouse.audit("backfill_changes").replace(changes), checks)


def _row_hashes(tables: dict[str, DataFrame]) -> DataFrame:
    digest = unhex(
        sha2(to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS), 256)
    ).alias("digest")
    return union_all(
        tables[name].select(
            lit(name).alias("table_name"),
            col(key).cast("string").alias("record_key"),
            digest,
        )
        for name, key in RECORD_KEYS.items()
    )
