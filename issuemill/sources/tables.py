"""Parquet tables with atomic overwrite, append and merge operations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    isnull,
    rank,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from issuemill.operators.combine import null_safe_join, with_shuffle_hint, union_all
from issuemill.sources.commits import (
    Commit,
    CommitLogState,
    committing,
    read_latest_state,
)
from issuemill.sources.files import Folder
from issuemill.sources.frames import empty_frame, write_with_metrics

# Compact when the deltas reach both the minimum count and the delta-to-base size ratio, or the maximum count.
COMPACT_FROM_DELTAS = 8
COMPACTION_THRESHOLD_RATIO = 0.2
MAX_DELTAS = 200

# Every read needs the delta keys. Up to this size they may be broadcast to avoid shuffling the base table.
MOST_BROADCAST_DELTA_BYTES = 1 << 20

_LOAD_TIME_COLUMN = "ingestion_timestamp"


class Table:
    """A merge-on-read Parquet table with atomic writes. A failed write leaves the previous contents intact.

    A merge writes only its delta, so its cost scales with the batch size rather than the table size. Reads apply the
    deltas, and compaction limits their number. ``label`` is an idempotency key: a write whose label is already
    committed is skipped, so replaying a micro-batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        primary_key: str | None = None,
    ):
        """With ``schema``, a table that does not exist yet reads as empty. ``primary_key`` is enforced on merges."""
        self._spark = spark
        self._root = Folder(spark, path)
        self._empty_schema = schema
        self._primary_key = primary_key

    def exists(self) -> bool:
        return bool(read_latest_state(self._root).live)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``where``. With a primary key, filter before applying the deltas."""
        state = read_latest_state(self._root)
        base, deltas = _split_base_and_deltas(state)
        if where is not None:
            if not (deltas and state.notes["key"] == [self._primary_key]):
                return self.read().filter(where)
            candidates = self._scan(state, state.live).filter(where)
            return _drop_superseded_rows(
                candidates, self._scan(state, deltas), self._primary_key
            ).drop("commit")
        if not deltas:
            return self._scan(state, base).drop("commit")
        delta_df = self._scan(state, deltas)
        key = state.notes["key"]
        delta_keys = delta_df.select(*key)
        can_broadcast = state.notes["delta_bytes"] <= MOST_BROADCAST_DELTA_BYTES
        unchanged_df = null_safe_join(
            self._scan(state, base),
            delta_keys if can_broadcast else with_shuffle_hint(delta_keys),
            key,
            "left_anti",
        )
        return union_all(
            [
                unchanged_df,
                _latest_rows_per_key(delta_df, key) if len(deltas) > 1 else delta_df,
            ]
        ).drop("commit")

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows for the given merge keys, filtering out other rows before applying the deltas."""
        state = read_latest_state(self._root)
        matched_df = null_safe_join(
            self._scan(state, state.live), keys, keys.columns, "left_semi"
        )
        return (
            _latest_rows_per_key(matched_df, keys.columns)
            if _split_base_and_deltas(state)[1]
            else matched_df
        ).drop("commit")

    def version(self) -> int:
        """Return the number of writes committed to the table."""
        return read_latest_state(self._root).version

    def merged_since(self, version: int) -> DataFrame | None:
        """Return the current rows for the keys merged after ``version``.

        Return None if there have been no writes since that version, or if any of them was not a merge.
        """
        state = read_latest_state(self._root)
        deltas = _split_base_and_deltas(state)[1]
        write_count = state.version - version
        if not 0 < write_count <= len(deltas):
            return None
        delta_df = self._scan(state, deltas[-write_count:])
        return (
            _latest_rows_per_key(delta_df, state.notes["key"])
            if write_count > 1
            else delta_df
        ).drop("commit")

    def high_water_mark(self) -> datetime | None:
        """The latest ``ingestion_timestamp`` in the table, if any. Every write notes it, so no row is read."""
        loaded_until = read_latest_state(self._root).notes.get("loaded_until")
        return datetime.fromisoformat(loaded_until) if loaded_until else None

    def origin(self) -> str | None:
        """Return the ``origin`` recorded by the last overwrite. Merges and compaction preserve it."""
        return read_latest_state(self._root).notes.get("origin")

    def replace(
        self, df: DataFrame, label: str = "", origin: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result. ``df`` may be derived from this table."""
        state = read_latest_state(self._root)
        if not state.has_seen(label):
            self._write(df, "replace", label, {"origin": origin}, state.live)
        return self.read()

    def append(self, df: DataFrame, label: str = "") -> None:
        state = read_latest_state(self._root)
        if _split_base_and_deltas(state)[1]:
            raise ValueError(
                f"{self._root.uri} holds merged deltas; compact it before appending."
            )
        if not state.has_seen(label):
            self._write(df, "append", label, state.notes)
        while commits_to_compact := (
            state := read_latest_state(self._root)
        ).foldable_appends():
            self._write(
                self._scan(state, commits_to_compact).drop("commit"),
                "append",
                "",
                state.notes,
                commits_to_compact,
            )

    def merge(self, delta_df: DataFrame, key: Sequence[str], label: str = "") -> None:
        """Upsert ``delta_df``, replacing all existing rows for each of its keys. Other keys are unaffected.

        New columns are added to the schema and are null in older rows. Null and duplicate keys are allowed unless the
        table has a primary key, in which case they raise ``ValueError`` and the table is left unchanged.
        """
        state = read_latest_state(self._root)
        if not state.has_seen(label):
            kind = "merge" if state.live else "replace"
            self._write(
                delta_df,
                kind,
                label,
                state.notes | {"key": key},
                unique=self._primary_key,
            )
        if self._needs_compaction():
            self.compact()

    def compact(self) -> None:
        state = read_latest_state(self._root)
        self._write(
            self.read(),
            "replace",
            "",
            state.notes | {"base_bytes": 0, "delta_bytes": 0},
            state.live,
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded commit folders. They are retained for active readers until an operator deletes them."""
        live_folders = [
            commit.folder_name for commit in read_latest_state(self._root).live
        ]
        older_folders = (
            name
            for name in self._root.matching("commit=*")
            if live_folders and name < live_folders[-1]
        )
        return [
            self._root.child(name) for name in older_folders if name not in live_folders
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        notes: dict,
        replacing: Sequence[Commit] = (),
        unique: str | None = None,
    ) -> None:
        """Commit ``df``, recording the table's resulting schema, sizes and high-water mark in the commit metadata."""
        schema = self._widened(_schema(notes), df.schema)
        metrics = (
            [F.max(_LOAD_TIME_COLUMN).cast("string")]
            if _LOAD_TIME_COLUMN in df.columns
            else []
        )
        size_key = "delta_bytes" if kind == "merge" else "base_bytes"
        with committing(self._root, kind, label, replacing) as pending_commit:
            load_times = filter(
                None,
                [
                    notes.get("loaded_until"),
                    *write_with_metrics(df, pending_commit.folder.uri, *metrics),
                ],
            )
            if unique:
                self._require_unique(
                    self._spark.read.schema(df.schema).parquet(
                        pending_commit.folder.uri
                    ),
                    unique,
                )
            pending_commit.notes = notes | {
                "schema": schema.jsonValue(),
                "loaded_until": max(load_times, default=None),
                size_key: notes.get(size_key, 0) + pending_commit.folder.size(),
            }

    def _require_unique(self, df: DataFrame, key: str) -> None:
        violations = df.groupBy(key).count().filter((col("count") > 1) | isnull(key))
        if example := violations.agg(first(struct(key, "count"))).first()[0]:
            raise ValueError(
                f"Refused a delta for {self._root.uri}: {example[1]} row(s) have the {key} {example[0]}."
            )

    def _widened(
        self, existing_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        for name in set(existing_schema.names) & set(incoming_schema.names):
            if (
                existing_schema[name].dataType.simpleString()
                != incoming_schema[name].dataType.simpleString()
            ):
                raise ValueError(
                    f"Column {name} of {self._root.uri} cannot change its type."
                )
        return StructType(
            [
                *existing_schema,
                *(
                    field
                    for field in incoming_schema
                    if field.name not in existing_schema.names
                ),
            ]
        )

    def _scan(self, state: CommitLogState, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            if self._empty_schema is None:
                raise FileNotFoundError(
                    f"No table has been written to {self._root.uri}."
                )
            return empty_frame(self._spark, self._empty_schema)
        reader = self._spark.read.schema(_schema(state.notes)).option(
            "basePath", self._root.uri
        )
        return reader.parquet(
            *(self._root.child(commit.folder_name) for commit in commits)
        )

    def _needs_compaction(self) -> bool:
        state = read_latest_state(self._root)
        delta_count = len(_split_base_and_deltas(state)[1])
        if delta_count < COMPACT_FROM_DELTAS:
            return False
        meets_size_threshold = (
            state.notes["delta_bytes"]
            >= COMPACTION_THRESHOLD_RATIO * state.notes["base_bytes"]
        )
        return meets_size_threshold or delta_count >= MAX_DELTAS


def _schema(notes: dict) -> StructType:
    return StructType.fromJson(notes["schema"]) if "schema" in notes else StructType()


def _split_base_and_deltas(state: CommitLogState) -> tuple[list[Commit], list[Commit]]:
    """Split the live commits into base commits and merge deltas."""
    return [commit for commit in state.live if commit.kind != "merge"], [
        commit for commit in state.live if commit.kind == "merge"
    ]


def _drop_superseded_rows(df: DataFrame, delta_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key appears in a later commit in ``delta_df``. Assumes keys are unique within each delta."""
    version = substring_index("commit", "-", 1).cast("int")
    key_versions = delta_df.select(col(key).alias("_key"), version.alias("_version"))
    return df.join(
        with_shuffle_hint(key_versions),
        (col(key) == col("_key")) & (version < col("_version")),
        "left_anti",
    )


def _latest_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    commit_rank = rank().over(Window.partitionBy(*key).orderBy(desc("commit")))
    return df.withColumn("_age", commit_rank).filter(col("_age") == 1).drop("_age")
