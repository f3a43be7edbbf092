"""Intermediate results, written as Parquet under the cluster's ``spark.checkpoint.dir``.

A written result is computed once however many branches read it, outlives any executor, and tells the planner its true
size. Everything lies in one folder that this application creates and that goes when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from issuemill.operators.combine import union_all
from issuemill.session import defaulting, is_local
from issuemill.sources.files import Folder, OwnedFolder
from issuemill.sources.frames import write_with_metrics

# This name cannot collide with a record's columns.
_IS_POPULATED_COLUMN = "is-filled"
# Concurrent writes share this setting, so it must be high enough for a bronze load.
_MAX_OPEN_FILES = 64


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="issuemill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    return OwnedFolder(_application_folder(spark, shared_folder(spark)), purpose)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to Parquet and return the materialized copy."""
    return materialize_with_metrics(frame)[0]


def materialize_with_metrics(frame: DataFrame, *metrics: Column) -> tuple:
    """Return a materialized copy of ``frame``, followed by the aggregate ``metrics`` computed in the same pass."""
    return Slot(frame.sparkSession).store(frame, *metrics)


@contextmanager
def staged(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``frame`` bound to the session ``spark``, and delete it on exit."""
    checkpoint = Slot(spark)
    try:
        yield checkpoint.store(frame)[0]
    finally:
        checkpoint.clear()


class Slot:
    """Holds one materialized DataFrame, such as iteration state. Storing a new one deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._held: OwnedFolder | None = None

    def store(self, frame: DataFrame, *metrics: Column) -> tuple:
        """Write ``frame`` and return the materialized copy, followed by the values of the aggregate ``metrics``."""
        folder = new_folder(self._spark, "frame")
        metric_values = write_with_metrics(frame, folder.uri, *metrics)
        self.clear()
        self._held = folder
        return self._spark.read.schema(frame.schema).parquet(folder.uri), *metric_values

    def extend(self, frame: DataFrame) -> DataFrame:
        """Append rows with the same schema to the checkpoint and return all stored rows."""
        write_with_metrics(frame, self._held.uri)
        return self._spark.read.schema(frame.schema).parquet(self._held.uri)

    def clear(self) -> None:
        if self._held:
            self._held.remove()
            self._held = None


class SparseCheckpoint(Slot):
    """A checkpoint for a DataFrame whose ``columns`` are null in nearly all rows.

    Populated rows are written to a separate partition in the same pass, so they can be read without a full scan.
    """

    def __init__(self, spark: SparkSession, *columns: str):
        super().__init__(spark)
        self._columns = columns
        self._stored: DataFrame | None = None

    def store(self, frame: DataFrame, *metrics: Column) -> tuple:
        """Store ``frame`` so that filters requiring a non-null sparse column scan only the populated partition."""
        folder = new_folder(self._spark, "frame")
        metric_values = self._write(frame, folder, *metrics)
        self.clear()
        self._held = folder
        unpopulated_rows = self._stored.filter(~col(_IS_POPULATED_COLUMN)).drop(
            _IS_POPULATED_COLUMN, *self._columns
        )
        return union_all([self.filled_rows(), unpopulated_rows]), *metric_values

    def extend(self, frame: DataFrame) -> DataFrame:
        self._write(frame, self._held)
        return self.all_rows()

    def filled_rows(self) -> DataFrame:
        """Return the stored rows in which at least one sparse column is non-null."""
        return self._stored.filter(col(_IS_POPULATED_COLUMN)).drop(_IS_POPULATED_COLUMN)

    def all_rows(self) -> DataFrame:
        return self._stored.drop(_IS_POPULATED_COLUMN)

    def _write(self, frame: DataFrame, folder: Folder, *metrics: Column) -> tuple:
        """Write both partitions with concurrent writers. By default, each task would buffer and sort all its rows."""
        flagged_rows = frame.withColumn(
            _IS_POPULATED_COLUMN, reduce(or_, map(isnotnull, self._columns))
        )
        with defaulting(
            self._spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        ):
            metric_values = write_with_metrics(
                flagged_rows, folder.uri, *metrics, partition_by=_IS_POPULATED_COLUMN
            )
        self._stored = self._spark.read.schema(flagged_rows.schema).parquet(folder.uri)
        return metric_values


@cache
def _application_folder(spark: SparkSession, parent: str) -> OwnedFolder:
    folder = OwnedFolder(Folder(spark, parent), "issuemill")
    folder.remove_at_exit()
    return folder
