"""Build the silver views, star schema and two marts, and run the data quality checks, in dependency order.

The warehouse tracks processed loads and their row counts in a state table. A build compares that table with bronze and
parses each entity once, from its oldest unprocessed load to its newest. This picks up late-arriving loads and does not
depend on the fact tables' high-water marks, which other jobs advance. Everything else is computed from stored, typed
tables, and the result matches a full refresh. The state table is written after the fact tables, so a build interrupted
at any point is safe to rerun.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, isnull, lit, when

from issuemill.functions.dates import CALENDAR, Calendar, load_time
from issuemill.models import backlog, dimensions, facts, lifecycle, silver
from issuemill.models.added_columns import with_added_columns
from issuemill.models.entities import (
    COMMENTS,
    ENTITIES,
    ISSUES,
    LABELS,
    MILESTONES,
    Entity,
)
from issuemill.operators.combine import with_shuffle_hint, union_all
from issuemill.plans import merges
from issuemill.quality.star_schema import (
    QualityReport,
    run_checks,
    with_silver_check_models,
)
from issuemill.session import run_concurrently
from issuemill.sources.bronze import Bronze
from issuemill.sources.scratch import materialize, materialize_with_metrics
from issuemill.sources.tables import Table
from issuemill.sources.warehouse import Warehouse

VIEWS = (
    *(f"silver_{entity.name}" for entity in ENTITIES),
    "silver_issues_labels",
    "silver_users",
)
DIMENSIONS = (
    "dim_users",
    "dim_labels",
    "dim_milestones",
    "dim_issues_labels",
    "dim_dates",
)
FACTS = ("fact_issues", "fact_comments")
MARTS = ("mart_backlog_daily", "mart_issue_lifecycle")
GOLD_TABLES = DIMENSIONS + FACTS + MARTS

_ORIGIN = "build"
_INPUTS = {
    ISSUES: (*facts.ISSUE_INPUTS, "label_ids"),
    COMMENTS: facts.COMMENT_INPUTS,
    LABELS: dimensions.LABEL_INPUTS,
    MILESTONES: dimensions.MILESTONE_INPUTS,
}
_RECORD_TABLES = {
    ISSUES: "fact_issues",
    COMMENTS: "fact_comments",
    LABELS: "dim_labels",
    MILESTONES: "dim_milestones",
}


def build(
    warehouse: Warehouse,
    bronze: Bronze,
    full_refresh: bool = False,
    calendar: Calendar = CALENDAR,
    after_stage: Callable[[str], None] = lambda stage: None,
) -> QualityReport:
    """Build every model, even if checks fail, and return the quality report for the caller to handle.

    ``full_refresh`` ignores existing tables and reads all of bronze. A full refresh also runs on the first build, and
    when another job has overwritten a dimension or fact table, since the loads that job processed are unknown.
    ``after_stage`` is called after each of ``dimensions``, ``fact_issues``, ``fact_comments`` and ``marts`` is written.
    """
    bronze = bronze.snapshot()
    updater = _StarSchemaUpdater(warehouse, bronze, full_refresh)
    updater.store_dimensions(calendar)
    after_stage("dimensions")
    issues = updater.store_issues()
    after_stage("fact_issues")
    updater.store_comments(issues)
    after_stage("fact_comments")

    star = {name: warehouse.gold(name).read() for name in DIMENSIONS + FACTS}
    report, *_ = run_concurrently(
        warehouse.spark,
        partial(_run_quality_checks, warehouse, star),
        lambda: warehouse.gold("mart_backlog_daily").replace(
            backlog.daily_backlog(issues, calendar=calendar)
        ),
        partial(_write_lifecycle_mart, warehouse, star),
        lambda: [
            silver.publish(*view)
            for view in silver.views(bronze, star["dim_users"]).items()
        ],
        updater.store_built_loads,
    )
    after_stage("marts")
    return report


def summarize_build(warehouse: Warehouse, report: QualityReport) -> DataFrame:
    """Return one row per model of a completed build, with its materialization, row count and check counts."""
    views = {name: warehouse.spark.table(name) for name in VIEWS}
    tables = {name: warehouse.gold(name).read() for name in GOLD_TABLES}
    check_counts = report.results.groupBy("model").agg(
        count("*").alias("check_count"), count_if(~col("passed")).alias("failed_checks")
    )
    materialization = when(col("name").isin(*views), "view").otherwise("table")
    return (
        row_counts(views | tables)
        .select(
            col("name").alias("model"),
            materialization.alias("materialization"),
            "row_count",
        )
        .join(check_counts, "model", "left")
        .fillna(0)
    )


def row_counts(dataframes: dict[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each DataFrame."""
    return union_all(
        df.select(lit(name).alias("name"), count("*").alias("row_count"))
        for name, df in dataframes.items()
    )


class _LoadRange(NamedTuple):
    """The loads to parse, from ``first`` to ``last``. Existing rows are reused for later loads, up to ``newest``."""

    first: datetime
    last: datetime = datetime.max
    newest: datetime = datetime.max

    def is_earlier(self) -> Column:
        return col("ingestion_timestamp") < load_time(self.first)

    def is_later(self) -> Column:
        loaded_at = col("ingestion_timestamp")
        return (loaded_at > load_time(self.last)) & (
            loaded_at <= load_time(self.newest)
        )


class _NewRows(NamedTuple):
    """An entity's parsed rows in the load range ``span``, and their deduplicated ``current`` records."""

    span: _LoadRange
    parsed: silver.ParsedEntity
    current: DataFrame


class _StarSchemaUpdater:
    """Writes the dimension and fact tables by combining unprocessed bronze rows with existing data."""

    def __init__(self, warehouse: Warehouse, bronze: Bronze, full_refresh: bool):
        self._warehouse = warehouse
        self._built_loads = warehouse.state("built_loads")
        targets = [self._built_loads, *map(warehouse.gold, DIMENSIONS + FACTS)]
        self._incremental = not full_refresh and all(
            table.origin() == _ORIGIN for table in targets
        )

        tagged = (
            bronze.table(entity.name).withColumn("entity", lit(entity.name))
            for entity in ENTITIES
        )
        self._loads = union_all(tagged).groupBy("entity", "ingestion_timestamp").count()
        ranges = {
            entity.name: _LoadRange(datetime.max if self._incremental else datetime.min)
            for entity in ENTITIES
        }
        if self._incremental:
            self._loads = materialize(self._loads)
            ranges.update(self._unbuilt_spans())
        parse_tasks = (
            partial(self._parse, bronze, entity, ranges[entity.name])
            for entity in ENTITIES
        )
        self._new = dict(zip(ENTITIES, run_concurrently(warehouse.spark, *parse_tasks)))

    def store_dimensions(self, calendar: Calendar) -> None:
        """Overwrite the dimensions, and update the quarantine and comment URL tables that later builds depend on."""
        gold = self._warehouse.gold
        new = {entity: rows.current for entity, rows in self._new.items()}
        run_concurrently(
            self._warehouse.spark,
            self._store_users,
            partial(
                self._renew,
                gold("dim_issues_labels"),
                ISSUES,
                silver.explode_label_ids(new[ISSUES]),
            ),
            partial(self._renew, gold("dim_labels"), LABELS, new[LABELS]),
            partial(
                self._renew,
                gold("dim_milestones"),
                MILESTONES,
                dimensions.build_dim_milestones(new[MILESTONES]),
            ),
            lambda: gold("dim_dates").replace(
                dimensions.build_dim_dates(self._warehouse.spark, calendar),
                origin=_ORIGIN,
            ),
            partial(
                self._upsert,
                self._comment_urls(),
                COMMENTS,
                new[COMMENTS].select("comment_id", "issue_url"),
            ),
            *(partial(self._set_aside, entity) for entity in ENTITIES),
        )

    def store_issues(self) -> DataFrame:
        """Upsert the new issues and return the full fact table."""
        fact = merges.fact_table(self._warehouse, ISSUES)
        self._upsert(
            fact,
            ISSUES,
            facts.build_fact_issues(self._new[ISSUES].current.drop("label_ids")),
        )
        return fact.read()

    def store_comments(self, issues: DataFrame) -> None:
        """Upsert the new comments, and reassign existing ones whose URL now resolves to a different issue.

        Only ids and URLs are read to find the comments to reassign.
        """
        fact = merges.fact_table(self._warehouse, COMMENTS)
        self._upsert(
            fact,
            COMMENTS,
            facts.build_fact_comments(self._new[COMMENTS].current, issues),
        )
        if not self._incremental:
            return
        previous = fact.read().select(
            "comment_id", col("issue_id").alias("attached_to")
        )
        resolved = facts.with_issue_id(self._comment_urls().read(), issues).join(
            with_shuffle_hint(previous), "comment_id"
        )
        reassigned = resolved.filter(~equal_null("issue_id", "attached_to")).select(
            "comment_id", "issue_id"
        )
        reassigned, reassigned_count = materialize_with_metrics(reassigned, count("*"))
        if reassigned_count:
            existing = fact.read_matching(reassigned.select("comment_id")).drop(
                "issue_id"
            )
            fact.merge(existing.join(reassigned, "comment_id"), [COMMENTS.key])

    def store_built_loads(self) -> None:
        self._built_loads.replace(
            self._loads.withColumn("star_version", lit(self._star_version())),
            origin=_ORIGIN,
        )

    def _star_version(self) -> int:
        """Return a version number that increases with every write to a dimension or fact table."""
        return sum(self._warehouse.gold(name).version() for name in DIMENSIONS + FACTS)

    def _unbuilt_spans(self) -> dict[str, _LoadRange]:
        """Return the load range to parse for each entity with unprocessed loads.

        Rows from a processed load are reused only if the star schema has had no writes since the last build completed.
        """
        processed = self._built_loads.read()
        loaded_at = col("ingestion_timestamp")
        is_unmodified = (
            col("star_version") == self._star_version()
            if "star_version" in processed.columns
            else lit(False)
        )
        loads = self._loads.join(
            processed.withColumn("is_intact", is_unmodified),
            self._loads.columns,
            "left",
        )
        is_unprocessed = isnull("is_intact")
        ranges = loads.groupBy("entity").agg(
            F.min(when(is_unprocessed, loaded_at)).alias("first"),
            F.max(when(is_unprocessed | ~col("is_intact"), loaded_at)).alias("last"),
            F.max(loaded_at).alias("newest"),
        )
        return {
            entity: _LoadRange(*bounds) for entity, *bounds in ranges.dropna().collect()
        }

    def _parse(
        self, bronze: Bronze, entity: Entity, load_range: _LoadRange
    ) -> _NewRows:
        """Parse the entity's loads in ``load_range``. A record superseded by a later load keeps its existing row."""
        evolved = with_added_columns(self._warehouse, entity)
        columns = (*_INPUTS[entity], *evolved.added)
        author_columns = silver.AUTHOR_INPUTS if "user_id" in entity.fields else ()
        if evolved.added:
            # Existing rows may predate the added columns, so their payloads must be parsed again.
            load_range = _LoadRange(load_range.first)
        unprocessed = bronze.loaded_since(load_range.first)
        later_records = None
        if load_range.last < load_range.newest:
            unprocessed = unprocessed.loaded_until(load_range.last)
            later_records = (
                self._warehouse.gold(_RECORD_TABLES[entity])
                .read()
                .filter(load_range.is_later())
            )
        parsed = silver.ParsedEntity(unprocessed, evolved, *columns, *author_columns)
        return _NewRows(
            load_range, parsed, parsed.current(*columns, excluding=later_records)
        )

    def _store_users(self) -> None:
        """Write the latest record per user. Existing rows already cover earlier loads, so those are not reread."""
        users = self._warehouse.gold("dim_users")
        candidates = [
            self._new[entity].parsed.authors() for entity in (ISSUES, COMMENTS)
        ]
        users.replace(
            silver.latest_users(union_all([*candidates, *self._stored(users)])),
            origin=_ORIGIN,
        )

    def _set_aside(self, entity: Entity) -> None:
        quarantine = merges.quarantine_table(self._warehouse, entity)
        new = self._new[entity]
        retained = [
            df.filter(new.span.is_earlier() | new.span.is_later())
            for df in self._stored(quarantine)
        ]
        if new.parsed.has_rows_without_id or quarantine.exists():
            quarantine.replace(union_all([new.parsed.without_id(), *retained]))

    def _renew(self, table: Table, entity: Entity, updates: DataFrame) -> None:
        """Overwrite ``table`` with ``updates`` plus the existing rows whose keys were not reloaded."""
        reloaded = with_shuffle_hint(self._new[entity].current)
        retained = [
            existing.join(reloaded, entity.key, "left_anti")
            for existing in self._stored(table)
        ]
        table.replace(union_all([updates, *retained]), origin=_ORIGIN)

    def _upsert(self, table: Table, entity: Entity, updates: DataFrame) -> None:
        if self._incremental:
            table.merge(updates, [entity.key])
        else:
            table.replace(updates, origin=_ORIGIN)

    def _stored(self, table: Table) -> list[DataFrame]:
        return [table.read()] if self._incremental else []

    def _comment_urls(self) -> Table:
        return self._warehouse.state("built_comment_urls")


def _write_lifecycle_mart(warehouse: Warehouse, star: dict[str, DataFrame]) -> None:
    inputs = (
        star[name]
        for name in ("fact_issues", "fact_comments", "dim_issues_labels", "dim_labels")
    )
    warehouse.gold("mart_issue_lifecycle").replace(
        lifecycle.build_lifecycle_from_facts(*inputs)
    )


def _run_quality_checks(
    warehouse: Warehouse, star: dict[str, DataFrame]
) -> QualityReport:
    """Run the checks, reading rows with missing ids from quarantine to avoid reparsing all of bronze."""
    quarantined = {
        entity: merges.quarantine_table(warehouse, entity).read() for entity in ENTITIES
    }
    return run_checks(warehouse, with_silver_check_models(star, quarantined))
