"""Extract and load queries that replay a dataset's recorded API pages and archived landing lines."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from issuemill.functions.dates import load_time
from issuemill.functions.payload import extract_fields
from issuemill.functions.text import extract_entity
from issuemill.operators.combine import with_shuffle_hint, union_all
from issuemill.session import run_concurrently
from issuemill.sources import compaction
from issuemill.sources.archive import LandingArchive
from issuemill.sources.bronze import BronzeStore, MalformedLinesError
from issuemill.sources.dataset import Dataset
from issuemill.sources.extract import (
    LANDED_STATUSES,
    extract,
    read_landed_records,
    raise_if_incomplete,
    replay_runs,
)
from issuemill.sources.landing import ENTITY_NAMES, Landing
from issuemill.sources.transports import RecordedTransport, endpoints_with_page_limit
from issuemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_TIME = datetime(2025, 7, 4)
DAILY_LOAD_TIMES = tuple(datetime(2025, 7, day) for day in (2, 3, 4, 5))


def extract_pages_to_landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None, run_no: int = 1
) -> DataFrame:
    """Extract every repository in one recorded run to the landing folder and return the landed records."""
    transport = RecordedTransport(Dataset(spark, data_dir).table("api_pages"), run_no)
    landing = Landing(spark, landing_dir)
    extract(transport.repositories(), transport, landing)
    return (
        read_landed_records(landing)
        .withColumn("record", extract_fields("raw_json", {"id": "string"}))
        .select(
            "repository",
            "entity",
            "line_no",
            col("record.id").alias("record_id"),
            "raw_json",
        )
    )


def extract_rerun_after_stop(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Replay all recorded runs into one folder and report which run last landed each repository and entity."""
    landing = Landing(spark, landing_dir)
    reports = replay_runs(Dataset(spark, data_dir).table("api_pages"), landing)
    latest_statuses = reports.groupBy("repository", "entity").agg(
        max_by("status", "run_no").alias("last_status"),
        F.max(when(col("status").isin(*LANDED_STATUSES), col("run_no"))).alias(
            "landed_run_no"
        ),
    )
    record_counts = (
        read_landed_records(landing)
        .groupBy("repository", "entity")
        .agg(count("*").alias("record_count"))
    )
    return latest_statuses.join(record_counts, ["repository", "entity"], "left").fillna(
        0, "record_count"
    )


def extract_full_history(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replay all recorded runs without page caps and report the cause of each failed extract.

    Failures are logged. With ``strict`` they also raise ``ExtractFailedError``, after all other extracts have landed.
    """
    recorded_pages = Dataset(spark, data_dir).table("api_pages")
    reports = replay_runs(
        recorded_pages, Landing(spark, landing_dir), endpoints_with_page_limit(None)
    )
    if strict:
        raise_if_incomplete(reports)
    return reports.withColumn("status", coalesce("cause", "status")).select(
        "repository",
        "run_no",
        "entity",
        "status",
        "pages_read",
        "record_count",
        "http_status",
        "message",
    )


def load_bronze_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the latest landed files into bronze, quarantining invalid lines, and return the stored rows."""
    bronze = Warehouse(spark, warehouse_dir).bronze
    bronze.load(_archive(spark, data_dir).restore(), run_at)
    return (
        union_all(bronze.table(entity) for entity in ENTITY_NAMES)
        .withColumn(
            "record", extract_fields("raw_json", {"id": "string", "body": "string"})
        )
        .select(
            extract_entity().alias("entity"),
            "source_file",
            "ingestion_timestamp",
            col("record.id").alias("record_id"),
            "record.body",
            "raw_json",
        )
    )


def load_bronze_strict(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Load each entity into bronze, aborting that entity's entire load if any of its lines is malformed."""
    bronze = Warehouse(spark, warehouse_dir).bronze
    landing = _archive(spark, data_dir).restore()
    loads = (
        partial(_load_strictly, bronze, landing, run_at, entity)
        for entity in ENTITY_NAMES
    )
    return union_all(run_concurrently(spark, *loads))


def load_bronze_changed_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = DAILY_LOAD_TIMES,
) -> DataFrame:
    """Run daily incremental loads over files that are overwritten in place, and report the action per run and file."""
    bronze = Warehouse(spark, warehouse_dir).bronze
    archive = _archive(spark, data_dir)
    for run_at in run_times:
        bronze.load(archive.restore(run_at), run_at)
    # Restoring a file resets its modification time, so take the original landing time from the archive.
    versions = union_all(
        archive.versions_at(run_at).withColumn("run_at", load_time(run_at))
        for run_at in run_times
    )
    history = with_shuffle_hint(bronze.history().drop("modified_at"))
    return versions.join(history, ["run_at", "source_file"]).select(
        "run_at", "source_file", "modified_at", "action", "rows_loaded"
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate full extracts in bronze, storing one row per payload and range of consecutive loads of a file."""
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse(spark, warehouse_dir)
    tables = run_concurrently(
        spark,
        *(
            partial(compaction.compact, warehouse, bronze, entity)
            for entity in ENTITY_NAMES
        )
    )
    compacted = union_all(
        df.select(lit(entity).alias("entity"), "*")
        for entity, df in zip(ENTITY_NAMES, tables)
    )
    compaction.report_savings(warehouse, compacted)
    return compacted


def _archive(spark: SparkSession, data_dir: str) -> LandingArchive:
    return LandingArchive(Dataset(spark, data_dir).table("landing_lines"))


def _load_strictly(
    bronze: BronzeStore, landing: Landing, run_at: datetime, entity: str
) -> DataFrame:
    try:
        status, outcome = "loaded", bronze.load(
            landing, run_at, [entity], on_error="abort"
        )
    except MalformedLinesError as error:
        log.error("%s: %s", entity, error)
        status, outcome = "aborted", error.outcome
    return bronze.table(entity).select(
        lit(entity).alias("entity"),
        lit(status).alias("status"),
        lit(outcome.file_count).cast("bigint").alias("file_count"),
        lit(outcome.rejected_lines).cast("bigint").alias("rejected_lines"),
        count("*").alias("rows_loaded"),
    )
