"""The daily pipeline, from issue tracker API pages or landed files to published marts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from issuemill.enrichment import job as enrichment
from issuemill.enrichment.classifiers import Classifier
from issuemill.functions.dates import CALENDAR, Calendar, load_time
from issuemill.operators.combine import union_all
from issuemill.plans.build import build
from issuemill.quality.star_schema import QualityReport
from issuemill.sources import extract
from issuemill.sources.bronze import LoadOutcome
from issuemill.sources.landing import Landing
from issuemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """The quality report, load outcome and optional extraction report of a daily run."""

    checks: QualityReport
    load: LoadOutcome
    extracts: DataFrame | None

    @property
    def passed(self) -> bool:
        """Whether all checks passed, meaning that every stage ran."""
        return self.checks.passed

    def raise_if_failed(self) -> None:
        """Raise on failed checks, unreadable files, or failed or truncated extracts."""
        self.checks.raise_if_failed()
        self.load.raise_if_unreadable()
        if self.extracts is not None:
            extract.raise_if_incomplete(self.extracts)


def log_stage(stage: str) -> None:
    log.info("Finished stage %s", stage)


def run_daily(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_at: datetime,
    classifier: Classifier,
    batch_size: int | None = None,
    calendar: Calendar = CALENDAR,
    after_stage: Callable[[str], None] = log_stage,
    extraction: Callable[[Landing], DataFrame] | None = None,
) -> DailyRunResult:
    """Load new and changed files, build and validate the warehouse, then classify new issues and publish the results.

    ``extraction``, such as ``partial(extract, repositories, transport)``, populates the landing directory first. Failed
    extracts and unreadable files do not block the run. If any check fails, the job ends without calling the
    classifier. Every completed run is logged to the audit tables ``runs`` and ``failed_extracts``.

    Each stage derives its pending work from the stored tables, so the job is idempotent: after an interruption at any
    point, rerun it with the same ``run_at`` without losing or duplicating data. ``after_stage`` is called with the name
    of each completed stage, and may raise to abort the job there.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing = Landing(spark, landing_dir)
    extracts = None
    classifications = None
    if extraction:
        extracts = extraction(landing)
        after_stage("extract")
    outcome = warehouse.bronze.load(landing, run_at)
    after_stage("load")
    result = DailyRunResult(
        build(warehouse, warehouse.bronze, calendar=calendar, after_stage=after_stage),
        outcome,
        extracts,
    )
    if result.passed:
        classifications = enrichment.enrich(
            warehouse, warehouse.gold("fact_issues").read(), classifier, batch_size
        ).verdicts
        after_stage("enrich")
        enrichment.publish(warehouse)
        after_stage("publish")
    _upsert_run_log(warehouse, run_at, result, classifications)
    return result


def _upsert_run_log(
    warehouse: Warehouse,
    run_at: datetime,
    result: DailyRunResult,
    classifications: DataFrame | None,
) -> None:
    """Upsert the run's metrics and failed extracts into the audit tables by ``run_at``, so a rerun replaces its row."""
    run_at_column = load_time(run_at).alias("run_at")
    failed_extracts = None
    if result.extracts is not None:
        failed_extracts = result.extracts.filter(col("status") == "failed")
        warehouse.audit("failed_extracts").merge(
            failed_extracts.select(run_at_column, "*"), ["run_at"]
        )
    load_history = warehouse.bronze.history().filter(col("run_at") == load_time(run_at))
    metric_sources = {
        "failed_extracts": failed_extracts,
        "failed_files": load_history.filter(col("action") == "failed"),
        "issue_rows": warehouse.gold("fact_issues").read(),
        "comment_rows": warehouse.gold("fact_comments").read(),
        "classified": classifications,
        "published_rows": warehouse.enriched_mart.read(),
    }
    tagged = [
        df.select(lit(name).alias("name"))
        for name, df in metric_sources.items()
        if df is not None
    ]
    run_metrics = union_all([load_history.select("rows_loaded"), *tagged]).agg(
        run_at_column,
        coalesce(F.sum("rows_loaded"), lit(0)).alias("rows_loaded"),
        *(count_if(col("name") == name).alias(name) for name in metric_sources),
        lit(len(result.checks.failed)).cast("bigint").alias("failed_checks"),
        lit(list(result.checks.failed))
        .cast("array<string>")
        .alias("failed_check_names"),
    )
    warehouse.audit("runs").merge(run_metrics, ["run_at"])
