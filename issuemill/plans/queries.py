"""Multi-step jobs replayed against a dataset's recorded API pages, landed lines or bronze history.

Each job writes to the warehouse at ``warehouse_dir``, or to a temporary one, and reports on the tables it wrote.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, broadcast, col, lit, to_date

from issuemill.enrichment.classifiers import ReplayClassifier
from issuemill.functions.dates import load_time, utc_date
from issuemill.models.added_columns import add_column
from issuemill.models.entities import COMMENTS, ISSUES
from issuemill.operators.combine import union_all
from issuemill.plans import backfill, build, merges
from issuemill.plans.daily import run_daily
from issuemill.plans.lifecycle_refresh import refresh_lifecycle
from issuemill.session import run_concurrently
from issuemill.sources.archive import LandingArchive
from issuemill.sources.bronze import Bronze
from issuemill.sources.dataset import Dataset
from issuemill.sources.extract import extract, landed_repository, replay_runs
from issuemill.sources.landing import ENTITY_NAMES, Landing
from issuemill.sources.transports import RecordedTransport
from issuemill.sources.warehouse import Warehouse

MERGE_TIMES = (datetime(2025, 3, 1), datetime(2025, 5, 1), datetime.max)
SCHEMA_EVOLUTION_TIMES = (datetime(2025, 3, 1), datetime(2025, 6, 15), datetime.max)
PIPELINE_RUN_TIMES = (datetime(2025, 7, 6), datetime(2025, 7, 7), datetime(2025, 7, 8))

# Each day's run time, and the stage after which its first attempt is interrupted.
RESTART_SCENARIO = (
    (datetime(2025, 7, 2), None),
    (datetime(2025, 7, 3), "load"),
    (datetime(2025, 7, 4), "fact_issues"),
)


def daily_batch_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = datetime(2025, 7, 4),
) -> DataFrame:
    """Run the full daily job on the latest landed files, and return one row per issue joined across the three marts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    landing = LandingArchive(dataset.table("landing_lines")).restore()
    result = run_daily(
        spark,
        landing.path,
        warehouse.path,
        run_at,
        ReplayClassifier(dataset.table("model_replies")),
    )
    backlog = warehouse.gold("mart_backlog_daily").read().select("full_date", "backlog")
    return (
        warehouse.gold("mart_issue_lifecycle")
        .read()
        # Safe to broadcast: the backlog mart has at most one row per calendar day.
        .join(broadcast(backlog), utc_date("created_at") == col("full_date"), "left")
        .join(
            warehouse.enriched_mart.read().select("issue_id", "severity"),
            "issue_id",
            "left",
        )
        .select(
            *(
                "issue_id",
                "state",
                "comment_count",
                "unique_commenters",
                "labels",
                "resolution_days",
            ),
            col("backlog").alias("backlog_at_creation"),
            "severity",
            lit(result.passed).alias("checks_passed"),
        )
    )


def daily_batch_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[tuple[datetime, str | None]] = RESTART_SCENARIO,
) -> DataFrame:
    """Run the daily job on successive days with interruptions and restarts, and return each table's row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    archive = LandingArchive(dataset.table("landing_lines"))
    classifier = ReplayClassifier(dataset.table("model_replies"))
    for run_at, stop_after in runs:
        run_job = partial(
            run_daily,
            spark,
            archive.restore(run_at).path,
            warehouse.path,
            run_at,
            classifier,
        )
        if stop_after:
            with suppress(InterruptedError):
                run_job(after_stage=_interrupt_after(stop_after))
        run_job()
    tables = {
        **{
            f"bronze_{entity}": warehouse.bronze.table(entity)
            for entity in ENTITY_NAMES
        },
        **{name: warehouse.gold(name).read() for name in build.GOLD_TABLES},
        "mart_issues_enriched": warehouse.enriched_mart.read(),
    }
    return build.row_counts(tables).withColumnRenamed("name", "table_name")


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all silver views and gold tables from bronze, run their checks, and summarize the run per model."""
    warehouse = Warehouse(spark, warehouse_dir)
    return build.summarize_build(
        warehouse, build.build(warehouse, Dataset(spark, data_dir).bronze)
    )


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    late_day: date = date(2025, 6, 2),
) -> DataFrame:
    """Build the warehouse without the load of ``late_day``, backfill that load, and return the changes per table."""
    source = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    is_late = to_date("ingestion_timestamp") == late_day
    warehouse.bronze.copy_from(
        Bronze(lambda entity: source.table(entity).filter(~is_late)), "punctual_loads.0"
    )
    build.build(warehouse, warehouse.bronze)
    warehouse.bronze.copy_from(
        Bronze(lambda entity: source.table(entity).filter(is_late)), "late_load.0"
    )
    return backfill.backfill(warehouse, warehouse.bronze).changes


def extract_to_enrichment_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
    run_times: Sequence[datetime] = PIPELINE_RUN_TIMES,
) -> DataFrame:
    """Run the full pipeline from extraction to the enriched mart on successive days, and return the run log.

    Run 0 starts from the latest landed files. Each later run first replays the extraction recorded for its run number.
    Failures are logged. With ``strict``, they are also raised after the last run.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    results = []
    landing = LandingArchive(dataset.table("landing_lines")).restore()
    for run_no, run_at in enumerate(run_times):
        transport = RecordedTransport(dataset.table("api_pages"), run_no)
        extraction = (
            partial(extract, transport.repositories(), transport) if run_no else None
        )
        classifier = ReplayClassifier(
            dataset.table("model_replies"), attempt_no=run_no + 1
        )
        results.append(
            run_daily(
                spark,
                landing.path,
                warehouse.path,
                run_at,
                classifier,
                extraction=extraction,
            )
        )
    for result in results if strict else ():
        result.raise_if_failed()
    run_no = array_position(array(*map(load_time, run_times)), col("run_at")) - 1
    return (
        warehouse.audit("runs")
        .read()
        .filter(run_no >= 0)
        .select(
            run_no.cast("int").alias("run_no"),
            *(
                "failed_extracts",
                "rows_loaded",
                "issue_rows",
                "comment_rows",
                "failed_checks",
                "classified",
            ),
            "published_rows",
        )
    )


def extract_to_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Extract paginated API responses, load them and build the lifecycle mart in one run."""
    landing = Landing(spark)
    warehouse = Warehouse(spark, warehouse_dir)
    replay_runs(Dataset(spark, data_dir).table("api_pages"), landing)
    warehouse.bronze.load(landing, run_at or datetime.now(timezone.utc))
    build.build(warehouse, warehouse.bronze)
    repositories = (
        warehouse.gold("fact_issues")
        .read()
        .select("issue_id", landed_repository().alias("repository"))
    )
    return repositories.join(
        warehouse.gold("mart_issue_lifecycle").read(), "issue_id"
    ).select(
        *(
            "issue_id",
            "repository",
            "state",
            "comment_count",
            "unique_commenters",
            "label_count",
            "labels",
        ),
        *("hours_to_first_comment", "resolution_days"),
    )


def fact_issues_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = MERGE_TIMES,
) -> DataFrame:
    """Update the issue fact table over several runs, each merging the rows loaded since the previous run."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    for run_at in run_times:
        merges.merge_issues(warehouse, bronze.loaded_before(run_at))
    return warehouse.gold("fact_issues").read()


def fact_comments_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = MERGE_TIMES,
) -> DataFrame:
    """Update the comment fact table over several runs, each resolving new comments against the issues loaded so far."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    for run_at in run_times:
        merges.merge_comments(warehouse, bronze.loaded_before(run_at))
    return warehouse.gold("fact_comments").read()


def fact_issues_new_column(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    column: str = "author_association",
    added_at: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Add a column to the issue fact table during a merge, without backfilling existing rows."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    merges.merge_issues(warehouse, bronze.loaded_before(added_at))
    add_column(warehouse, ISSUES, column, column, "string")
    merges.merge_issues(warehouse, bronze)
    return (
        warehouse.gold("fact_issues")
        .read()
        .select("issue_id", "state", column, "ingestion_timestamp")
    )


def facts_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    column: str = "reaction_count",
    path: str = "reactions.total_count",
    data_type: str = "bigint",
    run_times: Sequence[datetime] = SCHEMA_EVOLUTION_TIMES,
) -> DataFrame:
    """Add a column to both fact tables after the first run. Later runs populate it automatically."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)

    def merge_facts(run_at: datetime) -> None:
        jobs = (merges.merge_issues, merges.merge_comments)
        loaded = bronze.loaded_before(run_at)
        issues = merges.parse_new_issues(warehouse, loaded)
        run_concurrently(
            spark, *(partial(merge, warehouse, loaded, issues) for merge in jobs)
        )

    merge_facts(run_times[0])
    for entity in (ISSUES, COMMENTS):
        add_column(warehouse, entity, column, path, data_type)
    for run_at in run_times[1:]:
        merge_facts(run_at)
    return union_all(
        merges.fact_table(warehouse, entity)
        .read()
        .withColumns(
            {"table_name": lit(f"fact_{entity.name}"), "record_id": col(entity.key)}
        )
        .select("table_name", "record_id", "ingestion_timestamp", column)
        for entity in (ISSUES, COMMENTS)
    )


def orphan_comment_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill ``issue_id`` for comments merged before their issue arrived, without rebuilding the fact table."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    fact_comments_merge(spark, data_dir, warehouse.path)
    return merges.repair_orphans(
        warehouse, bronze, merges.issue_urls(warehouse, bronze)
    )


def merge_delta_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the issue fact table from validated extracts, rejecting any extract with a null or duplicate id."""
    return merges.merge_valid_extracts(
        Warehouse(spark, warehouse_dir), Dataset(spark, data_dir).bronze
    )


def lifecycle_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stored_at: datetime = datetime(2025, 6, 15),
) -> DataFrame:
    """Build the lifecycle mart as of ``stored_at``, refresh it incrementally, and return the changed rows."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_lifecycle(warehouse, bronze.loaded_before(stored_at))
    return refresh_lifecycle(warehouse, bronze)


def _interrupt_after(last_stage: str) -> Callable[[str], None]:
    def interrupt(stage: str) -> None:
        if stage == last_stage:
            raise InterruptedError(stage)

    return interrupt
