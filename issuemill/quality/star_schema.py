"""The 35 data quality checks that the star schema must pass before downstream models are built."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from issuemill.functions.dates import date_keys
from issuemill.models import dimensions, facts, silver
from issuemill.models.entities import (
    COMMENTS,
    ENTITIES,
    ISSUES,
    LABELS,
    MILESTONES,
    Entity,
)
from issuemill.operators.combine import union_all
from issuemill.quality import checks
from issuemill.quality.checks import Key, Model, not_null, relationship, unique
from issuemill.session import run_concurrently, defaulting
from issuemill.sources.bronze import Bronze
from issuemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ISSUE = Key("fact_issues", "issue_id")
_COMMENT = Key("fact_comments", "comment_id")
_USER = Key("dim_users", "user_id")
_LABEL = Key("dim_labels", "label_id")
_MILESTONE = Key("dim_milestones", "milestone_id")
_DATE = Key("dim_dates", "date_key")

_RECORD_KEYS = {
    ISSUES: _ISSUE,
    COMMENTS: _COMMENT,
    LABELS: _LABEL,
    MILESTONES: _MILESTONE,
}
# Maps each silver key to the gold key with the same values.
_GOLD_KEYS = {
    **{
        Key(f"silver_{entity.name}", entity.key): key
        for entity, key in _RECORD_KEYS.items()
    },
    Key("silver_users", "user_id"): _USER,
}
_PRIMARY_KEYS = (*_GOLD_KEYS, *_GOLD_KEYS.values())
_PARENTS = {
    "fact_issues": (_USER, _MILESTONE),
    "fact_comments": (_ISSUE, _USER),
    "dim_issues_labels": (_ISSUE, _LABEL),
}
_DATED_EVENTS = {
    "fact_issues": facts.ISSUE_EVENTS,
    "fact_comments": facts.COMMENT_EVENTS,
    "dim_milestones": dimensions.MILESTONE_EVENTS,
}

KEY_CHECKS = tuple(
    check(key, _GOLD_KEYS.get(key))
    for key in _PRIMARY_KEYS
    for check in (unique, not_null)
)
RELATIONSHIP_CHECKS = (
    *(
        relationship(Key(model, parent.column), parent)
        for model, parents in _PARENTS.items()
        for parent in parents
    ),
    *(
        relationship(Key(model, f"{name}_date_key"), _DATE)
        for model, names in _DATED_EVENTS.items()
        for name in names
    ),
)
CHECKS = KEY_CHECKS + RELATIONSHIP_CHECKS

# Each task keeps the counts for all its keys in memory, which takes about 30 times the size of the shuffled keys.
_SHUFFLED_KEYS_PER_TASK = "8m"


class ChecksFailedError(Exception):
    """The star schema was built, but failed some of its checks."""


@dataclass(frozen=True)
class QualityReport:
    """``results`` has one row per check; ``failed`` describes each failed check."""

    results: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ChecksFailedError("; ".join(self.failed))


def run_checks(warehouse: Warehouse, models: Mapping[str, Model]) -> QualityReport:
    """Run every check, even if some fail, and write the results to the warehouse."""
    with defaulting(
        warehouse.spark,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        _SHUFFLED_KEYS_PER_TASK,
    ):
        results = warehouse.audit("quality_report").replace(
            checks.summarize_checks(models, CHECKS)
        )
    description = format_string("%s.%s %s: %d", *checks.CHECK_COLUMNS, "failures")
    failed = tuple(
        sorted(
            row[0]
            for row in results.filter(~col("passed")).select(description).collect()
        )
    )
    if failed:
        log.warning(
            "%d of %d checks failed: %s", len(failed), len(CHECKS), "; ".join(failed)
        )
    return QualityReport(results, failed)


def with_silver_check_models(
    gold: Mapping[str, DataFrame], null_id_rows: Mapping[Entity, DataFrame]
) -> dict[str, Model]:
    """Add the silver models to check, each consisting of the current records plus all rows with a null id.

    Duplicates from repeated full extracts are expected, so they must not fail the uniqueness check.
    """
    silver_models = {
        f"silver_{entity.name}": (gold[key.model], null_id_rows[entity])
        for entity, key in _RECORD_KEYS.items()
    }
    return {**gold, **silver_models, "silver_users": gold["dim_users"]}


def key_columns(spark: SparkSession, bronze: Bronze) -> dict[str, Model]:
    """Derive each model's key columns directly from bronze, so checks can run without building a warehouse."""

    def parse_entity(
        entity: Entity, events: Mapping[str, str], *columns: str
    ) -> tuple[silver.ParsedEntity, DataFrame]:
        parsed = silver.ParsedEntity(bronze, entity, *columns, *events.values())
        return parsed, parsed.current(*columns, *events.values()).select(
            entity.key, *columns, *date_keys(**events)
        )

    results = run_concurrently(
        spark,
        partial(
            parse_entity,
            ISSUES,
            facts.ISSUE_EVENTS,
            "issue_url",
            "user_id",
            "milestone_id",
            "label_ids",
        ),
        partial(parse_entity, COMMENTS, facts.COMMENT_EVENTS, "issue_url", "user_id"),
        partial(parse_entity, LABELS, {}),
        partial(parse_entity, MILESTONES, dimensions.MILESTONE_EVENTS),
    )
    tables, (issues, comments, labels, milestones) = zip(*results)
    gold = {
        "dim_users": union_all(
            table.rows.select("user_id") for table in tables[:2]
        ).distinct(),
        "dim_dates": dimensions.build_dim_dates(spark),
        "dim_labels": labels,
        "dim_milestones": milestones,
        "dim_issues_labels": silver.explode_label_ids(issues),
        "fact_issues": issues,
        "fact_comments": facts.with_issue_id(comments, issues),
    }
    return with_silver_check_models(
        gold, {table.entity: table.without_id() for table in tables}
    )
