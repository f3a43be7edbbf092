"""Bronze layer: four append-only tables of raw payloads with lineage columns, and their ingestion logic."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from issuemill.functions.dates import as_naive_utc, load_time
from issuemill.functions.text import extract_entity
from issuemill.operators.columns import with_column_evaluated_once
from issuemill.operators.combine import with_shuffle_hint, union_all
from issuemill.session import run_concurrently, defaulting
from issuemill.sources.commits import Commit, committing, read_latest_state
from issuemill.sources.files import Folder
from issuemill.sources.frames import empty_frame, write_with_metrics
from issuemill.sources.landing import (
    ENTITY_NAMES,
    Landing,
    invalid_line_reason,
    reading_plan,
)
from issuemill.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

BRONZE_SCHEMA = "raw_json string, ingestion_timestamp timestamp_ntz, source_file string"
HISTORY_SCHEMA = (
    "run_at timestamp_ntz, source_file string, modified_at timestamp_ntz, size bigint, action string,"
    " rows_loaded bigint, rows_rejected bigint, error string"
)

_REJECTS = "rejects"
_HISTORY = "history"

# A task that writes more (table, load date) partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64


class Bronze:
    """Storage-agnostic view of the four bronze tables. ``read_table`` returns the table for an entity name."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    def table(self, entity: str) -> DataFrame:
        return self._read(entity).select(
            "raw_json", "ingestion_timestamp", "source_file"
        )

    def snapshot(self) -> "Bronze":
        """Return a view that lists each table's files once, so that every scan in a job sees the same rows."""
        return Bronze(cache(self._read))

    def loaded_before(self, cutoff: datetime) -> "Bronze":
        """Filter to rows loaded strictly before ``cutoff``."""
        return Bronze(
            lambda entity: self._read(entity).filter(
                col("ingestion_timestamp") < load_time(cutoff)
            )
        )

    def loaded_since(self, cutoff: datetime) -> "Bronze":
        """Filter to rows loaded at or after ``cutoff``, pruning earlier ``load_date`` partitions."""
        lower_bound = load_time(cutoff)

        def read_table(entity: str) -> DataFrame:
            df = self._read(entity).filter(col("ingestion_timestamp") >= lower_bound)
            return (
                df.filter(col("load_date") >= to_date(lower_bound))
                if "load_date" in df.columns
                else df
            )

        return Bronze(read_table)

    def loaded_after(self, high_water_mark: datetime | None) -> "Bronze":
        """Filter to rows loaded strictly after ``high_water_mark``, or keep all rows if it is ``None``."""
        return (
            self.loaded_since(high_water_mark + datetime.resolution)
            if high_water_mark
            else self
        )

    def loaded_until(self, cutoff: datetime) -> "Bronze":
        """Filter to rows loaded at or before ``cutoff``, pruning later ``load_date`` partitions."""
        upper_bound = load_time(cutoff)

        def read_table(entity: str) -> DataFrame:
            df = self._read(entity).filter(col("ingestion_timestamp") <= upper_bound)
            return (
                df.filter(col("load_date") <= to_date(upper_bound))
                if "load_date" in df.columns
                else df
            )

        return Bronze(read_table)


class BronzeStream(Bronze):
    """The bronze tables as streams. ``at_rest`` is a batch view that always includes every row streamed so far."""

    def __init__(self, read_table: Callable[[str], DataFrame], at_rest: Bronze):
        super().__init__(read_table)
        self.at_rest = at_rest


class LoadOutcome(NamedTuple):
    """A load's counts of listed files, malformed lines and unreadable files, plus one example file with errors."""

    file_count: int = 0
    rejected_lines: int = 0
    offending_file: str | None = None
    failed_files: int = 0

    def describe_faults(self) -> str:
        summary = f"{self.rejected_lines} malformed line(s) and {self.failed_files} unreadable file(s)"
        return f"{summary}; see {self.offending_file}"

    def raise_if_unreadable(self) -> None:
        if self.failed_files:
            raise UnreadableFilesError(
                f"{self.failed_files} file(s) could not be read; the load history names them."
            )


class UnreadableFilesError(Exception):
    """Some files could not be fully read. All other files were loaded."""


class MalformedLinesError(Exception):
    """A strict load encountered malformed JSON lines or an unreadable file, and committed nothing for that entity."""

    def __init__(self, outcome: LoadOutcome):
        super().__init__(f"Load aborted over {outcome.describe_faults()}")
        self.outcome = outcome


class BronzeStore(Bronze):
    """Bronze tables stored in a folder, along with rejected lines and the file load history.

    An entity's rows, rejects and history are written in one atomic commit, so they stay consistent if a job fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(lambda entity: self._scan([entity], BRONZE_SCHEMA))
        self._spark = spark
        self._root = Folder(spark, path)

    def rejects(self) -> DataFrame:
        """Return the malformed lines from all loads."""
        df = self._scan([_REJECTS], BRONZE_SCHEMA)
        return df.select(
            col("raw_json").alias("line"), "ingestion_timestamp", "source_file"
        )

    def history(self) -> DataFrame:
        """Return one row per load and listed file. ``action`` is ``new``, ``changed``, ``unchanged`` or ``failed``."""
        return self._scan([_HISTORY], HISTORY_SCHEMA).drop("commit", "table")

    def load(
        self,
        landing: Landing,
        run_at: datetime,
        entities: Sequence[str] = ENTITY_NAMES,
        on_error: Literal["continue", "abort"] = "continue",
    ) -> LoadOutcome:
        """Append new files and files whose modification time or size changed, with ``run_at`` as the ingestion time.

        Malformed lines go to the rejects table. A file that cannot be fully read loads no rows, is recorded as failed,
        and is retried on every later load. With ``on_error="abort"`` both raise ``MalformedLinesError`` instead. Each
        entity is committed independently. Rerunning a completed load is a no-op. ``run_at`` must increase between
        loads, because the fact tables select new rows by ingestion time.
        """
        entities = [
            entity
            for entity in entities
            if self._is_due(entity, _commit_label(entity, run_at))
        ]
        if not entities:
            return LoadOutcome()
        pending_filters = (
            _is_pending() & (extract_entity() == entity) for entity in entities
        )
        parts, *plans = materialize_with_metrics(
            self._with_actions(landing, entities), *map(reading_plan, pending_filters)
        )
        loads = (
            partial(self._load_entity, landing, parts, run_at, on_error, *args)
            for args in zip(entities, plans)
        )
        file_counts, rejected, bad_files, failed = zip(
            *run_concurrently(self._spark, *loads)
        )
        outcome = LoadOutcome(
            sum(file_counts),
            sum(rejected),
            min(filter(None, bad_files), default=None),
            sum(failed),
        )
        if outcome.offending_file:
            log.warning("Went on past %s", outcome.describe_faults())
        return outcome

    def append(self, lines: DataFrame, label: str) -> None:
        """Store each ``line`` under its own ``source_file`` and ``ingestion_timestamp``, once per ``label``."""
        self._append(_route_lines(lines), label)

    def copy_from(self, source: Bronze, label: str) -> None:
        """Copy all rows from ``source`` unchanged, including ingestion timestamps. Idempotent per ``label``."""
        self._append(
            union_all(
                source.table(name).withColumn("table", lit(name))
                for name in ENTITY_NAMES
            ),
            label,
        )

    def _append(self, df: DataFrame, label: str) -> None:
        if not read_latest_state(self._root).has_seen(label):
            with committing(self._root, "append", label) as pending_commit:
                _write_rows(df, pending_commit.folder)
        while commits_to_compact := read_latest_state(self._root).foldable_appends():
            compacted = self._scan(
                [*ENTITY_NAMES, _REJECTS],
                f"{BRONZE_SCHEMA}, table string",
                commits_to_compact,
            )
            with committing(
                self._root, "append", replacing=commits_to_compact
            ) as pending_commit:
                _write_rows(compacted, pending_commit.folder)

    def _is_due(self, entity: str, label: str) -> bool:
        labels = [
            commit.label
            for commit in read_latest_state(self._root).live
            if commit.label.startswith(f"load_{entity}.")
        ]
        if label not in labels and label < max(labels, default=label):
            raise ValueError(
                f"Cannot load {entity} as {label}: the later {max(labels)} exists."
            )
        return label not in labels

    def _with_actions(self, landing: Landing, entities: Sequence[str]) -> DataFrame:
        version = struct("modified_at", "size")
        loaded = self.history().filter(col("action") != "failed")
        last_seen = loaded.groupBy("source_file").agg(
            max_by(version, "run_at").alias("last_seen")
        )
        action = when(col("last_seen").isNull(), "new").when(
            col("last_seen") == version, "unchanged"
        )
        parts = landing.parts(entities).join(
            with_shuffle_hint(last_seen), "source_file", "left"
        )
        parts = landing.with_errors(
            parts.withColumn("action", action.otherwise("changed")), _is_pending()
        )
        return parts.withColumn(
            "action", when(isnull("error"), col("action")).otherwise("failed")
        )

    def _load_entity(
        self,
        landing: Landing,
        parts: DataFrame,
        run_at: datetime,
        on_error: str,
        entity: str,
        plan: Row,
    ) -> LoadOutcome:
        parts = parts.filter(extract_entity() == entity)
        with committing(
            self._root, "load", _commit_label(entity, run_at)
        ) as pending_commit:
            if plan.weight:
                lines = landing.read(parts.filter(_is_pending()), plan)
                _write_rows(
                    _route_lines(
                        lines.withColumn("ingestion_timestamp", load_time(run_at))
                    ),
                    pending_commit.folder,
                )
            outcome = self._write_history(
                parts.filter("is_first"), run_at, pending_commit.folder
            )
            if outcome.offending_file and on_error == "abort":
                raise MalformedLinesError(outcome)
        return outcome

    def _write_history(
        self, files: DataFrame, run_at: datetime, folder: Folder
    ) -> LoadOutcome:
        """Write one load history row per file, with row counts computed from the data just written."""
        is_reject = col("table") == _REJECTS
        has_failed = col("action") == "failed"
        counts = (
            self._spark.read.schema("source_file string, table string")
            .parquet(folder.uri)
            .groupBy("source_file")
            .agg(
                count_if(~is_reject).alias("rows_loaded"),
                count_if(is_reject).alias("rows_rejected"),
            )
        )
        file_columns = ("source_file", "modified_at", "size", "action", "error")
        file_metadata = files.select(load_time(run_at).alias("run_at"), *file_columns)
        history = file_metadata.join(
            with_shuffle_hint(counts), "source_file", "left"
        ).fillna(0)
        offending_file = F.min(
            when(has_failed | (col("rows_rejected") > 0), col("source_file"))
        )
        metrics = (
            count("*"),
            coalesce(F.sum("rows_rejected"), lit(0)),
            offending_file,
            count_if(has_failed),
        )
        return LoadOutcome(
            *write_with_metrics(history, folder.child(f"table={_HISTORY}"), *metrics)
        )

    def _scan(
        self, tables: Sequence[str], schema: str, commits: Sequence[Commit] = ()
    ) -> DataFrame:
        paths = [
            self._root.child(f"{commit.folder_name}/{subfolder}")
            for commit in commits or read_latest_state(self._root).live
            for subfolder in commit.subfolders
            if subfolder.removeprefix("table=") in tables
        ]
        if not paths:
            return empty_frame(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root.uri)
            .parquet(*paths)
        )


def _commit_label(entity: str, run_at: datetime) -> str:
    return f"load_{entity}.{as_naive_utc(run_at):%Y%m%dT%H%M%S%f}"


def _is_pending() -> Column:
    return col("action").isin("new", "changed")


def _route_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a target ``table``: its entity's table or the rejects. Drop blank lines and null tokens."""
    validated = with_column_evaluated_once(
        lines, "fault", invalid_line_reason(col("line"))
    )
    table = when(col("fault").isNull(), extract_entity()).when(
        col("fault") == "malformed", _REJECTS
    )
    routed = validated.select(
        col("line").alias("raw_json"),
        "ingestion_timestamp",
        "source_file",
        table.alias("table"),
    )
    return routed.filter(col("table").isNotNull())


def _write_rows(df: DataFrame, folder: Folder) -> None:
    """Append rows partitioned by table and load date. Concurrent writers avoid buffering all payloads for a sort."""
    output_df = df.drop("commit").withColumn(
        "load_date", to_date("ingestion_timestamp")
    )
    with defaulting(
        df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        output_df.write.partitionBy("table", "load_date").mode("append").parquet(
            folder.uri
        )
