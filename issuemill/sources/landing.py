"""The landing folder: plain or gzipped JSON Lines files under ``raw/ENTITY/``, overwritten under fixed names.

A large file may continue in part files (``NAME.issuemill-part-1`` and so on) for parallel writes and reads. These are
written after the first part, so any that are older than it are stale leftovers from a previous version and are skipped.
The part suffix and Hadoop's checksum files, ``.NAME.crc``, are the only reserved names. All other files are data.
"""

import re
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    timestamp_millis,
    trim,
    url_decode,
    when,
)

from issuemill.functions.payload import is_valid_json
from issuemill.session import configure, defaulting
from issuemill.sources import landed_files
from issuemill.sources.files import Folder, OwnedFolder, escape_glob
from issuemill.sources.scratch import materialize_with_metrics, new_folder

ENTITY_NAMES = ("issues", "comments", "labels", "milestones")

# Sentinel lines that represent a null record.
NULL_TOKENS = ("\\N", "NULL")

# Target uncompressed bytes per read task. Larger uncompressed files are split across tasks.
BYTES_PER_TASK = 64 << 20

_PART_MARKER = ".issuemill-part-"
_PART_SUFFIX = rf"{re.escape(_PART_MARKER)}(\d+)(\.gz)?$"
_CHECKSUM_FILE = r"/\.[^/]+\.crc$"

# Spark skips names that start with a dot or an underscore, and Hadoop cannot address names with a colon.
_ESCAPES = {"/.": "/%2E", "/_": "/%5F", ":": "%3A"}
_HIDDEN_FROM_SPARK = r"/[._]|:|\._COPYING_$"

_UNSPLITTABLE = "|".join([*landed_files.CODECS, r"\.lz4$"])
_HADOOP_CODECS = r"\.(lz4|lzo|lzo_deflate|snappy)$"

# Estimates for sizing read tasks: the compression ratio, and the cost in bytes of opening a file and starting a task.
_COMPRESSION_RATIO = 8
_FILE_OPEN_COST_BYTES = 16 << 10
_MIN_BYTES_PER_TASK = 4 << 20

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def invalid_line_reason(text: Column) -> Column:
    """Classify an invalid line as ``blank``, ``null_token`` or ``malformed``. Return null for valid JSON."""
    return (
        when(is_valid_json(text), lit(None))
        .when(trim(text) == "", "blank")
        .when(text.isin(*NULL_TOKENS), "null_token")
        .otherwise("malformed")
    )


def is_entity_file(source_file: Column) -> Column:
    return source_file.rlike(f"^raw/({'|'.join(ENTITY_NAMES)})/")


def reading_plan(wanted: Column) -> Column:
    """Aggregate ``wanted`` parts into an estimated read cost in bytes (``weight``) and names needing Hadoop codecs."""
    estimated_bytes = col("length") * when(
        col("name").rlike(_UNSPLITTABLE), _COMPRESSION_RATIO
    ).otherwise(1)
    return struct(
        coalesce(
            F.sum(when(wanted, estimated_bytes + _FILE_OPEN_COST_BYTES)), lit(0)
        ).alias("weight"),
        collect_set(when(wanted & _needs_hadoop_codec(), col("name"))).alias(
            "hadoop_names"
        ),
    )


class Landing:
    """The landing folder at ``path``, or a new scratch folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = configure(spark)
        self._root = Folder(spark, path) if path else new_folder(spark, "landing")
        self.path = self._root.uri

    def write(self, lines: DataFrame, has_later_parts: bool) -> None:
        """Overwrite each ``file_name`` in ``lines`` with its ``line`` values, ordered by ``position``.

        Each zero-based ``part`` of a file is written by one task. A single null line produces an empty file. Part
        writes are atomic and idempotent, so task retries are safe.
        """
        is_first = col("part") == 0
        compression = when(col("file_name").endswith(".gz"), ".gz").otherwise("")
        suffix = when(is_first, "").otherwise(
            format_string(f"{_PART_MARKER}%d%s", "part", compression)
        )
        name = concat("file_name", suffix)
        for unescaped, escaped in _ESCAPES.items():
            name = replace(name, lit(unescaped), lit(escaped))
        content = coalesce(concat(col("line").cast("binary"), lit(b"\n")), lit(b""))
        staging_folder = OwnedFolder(self._root, "drafts")
        try:
            for part_filter in (is_first, ~is_first)[: 1 + has_later_parts]:
                (
                    lines.filter(part_filter)
                    .repartition("file_name", "part")
                    .sortWithinPartitions("file_name", "part", "position")
                    .select(name.alias("name"), content.alias("content"))
                    .mapInArrow(
                        partial(
                            landed_files.write_files, self.path, staging_folder.name
                        ),
                        "name string",
                    )
                    .write.format("noop")
                    .mode("append")
                    .save()
                )
        finally:
            staging_folder.remove()

    def new_report_path(self) -> str:
        """Create an empty, timestamped folder under ``reports/`` for an extraction report and return its URI."""
        return OwnedFolder(
            self._root, f"reports/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
        ).uri

    def parts(self, entities: Sequence[str] = ENTITY_NAMES) -> DataFrame:
        """List the stored ``name`` and ``length`` of each part of each non-empty file. Listing runs on the executors.

        ``source_file``, ``modified_at`` and ``size`` describe the whole file, and ``is_first`` marks its first part.
        """
        num_tasks = self._spark.sparkContext.defaultParallelism
        list_shard_files = partial(
            landed_files.list_files, self.path, self._folders(entities), num_tasks
        )
        name = col("name")
        by_file = Window.partitionBy("source_file")
        return (
            self._spark.range(0, num_tasks, numPartitions=num_tasks)
            .mapInArrow(list_shard_files, landed_files.LISTING_SCHEMA)
            .filter(~name.rlike(_CHECKSUM_FILE))
            .withColumns(
                {
                    "source_file": _source_file(name),
                    "is_first": ~name.rlike(_PART_SUFFIX),
                }
            )
            .withColumn(
                "written_at", timestamp_millis("written_millis").cast("timestamp_ntz")
            )
            .withColumn(
                "started_at",
                F.max(when(col("is_first"), col("written_at"))).over(by_file),
            )
            .filter(col("written_at") >= col("started_at"))
            .withColumns(
                {
                    "modified_at": F.max("written_at").over(by_file),
                    "size": F.sum("length").over(by_file),
                }
            )
            .select(
                "name",
                "length",
                "written_at",
                "is_first",
                "source_file",
                "modified_at",
                "size",
            )
        )

    def with_errors(self, parts: DataFrame, wanted: Column) -> DataFrame:
        """Add an ``error`` column, set on every part of a ``wanted`` file if any of its parts is unreadable."""
        root_uri = self.path

        def find_errors(names: pa.Array) -> pa.Array:
            return landed_files.find_read_errors(root_uri, names)

        return (
            parts.repartition(self._spark.sparkContext.defaultParallelism, "name")
            .withColumn(
                "error", arrow_udf(find_errors, "string")(when(wanted, col("name")))
            )
            .withColumn("error", F.min("error").over(Window.partitionBy("source_file")))
        )

    def lines(self, entities: Sequence[str] = ENTITY_NAMES) -> DataFrame:
        """Read every ``line`` of every file, with its ``source_file`` and its ``position`` in that file."""
        return self.read(
            *materialize_with_metrics(self.parts(entities), reading_plan(lit(True)))
        )

    def read(self, parts: DataFrame, plan: Row) -> DataFrame:
        """Read the lines of ``parts``, given their ``reading_plan`` as ``plan``. Invalid UTF-8 becomes U+FFFD.

        Parts are distributed across tasks that open them by name, which avoids listing the folder again.
        """
        name = col("name")
        start = col("start")
        step = lit(BYTES_PER_TASK)
        max_start = when(name.rlike(_UNSPLITTABLE), 0).otherwise(col("length") - 1)
        min_partitions = min(
            self._spark.sparkContext.defaultParallelism,
            plan.weight // _MIN_BYTES_PER_TASK + 1,
        )
        raw_lines = (
            parts.filter(~_needs_hadoop_codec())
            .withColumn("start", explode(sequence(lit(0), max_start, step)))
            .withColumns(
                {
                    "end": when(start + step <= max_start, start + step),
                    "part": _part_number(name),
                }
            )
            .select("name", "source_file", "part", "start", "end")
            .repartition(max(min_partitions, ceil(plan.weight / BYTES_PER_TASK)))
            .mapInArrow(
                partial(landed_files.read_lines, self.path), landed_files.LINE_SCHEMA
            )
        )
        if plan.hadoop_names:
            raw_lines = raw_lines.union(self._read_through_hadoop(plan.hadoop_names))
        return raw_lines.select(
            "source_file",
            make_valid_utf8(col("line").cast("string")).alias("line"),
            struct("part", "start", monotonically_increasing_id()).alias("position"),
        )

    def _read_through_hadoop(self, names: Sequence[str]) -> DataFrame:
        """Read files with Hadoop codecs. Listing uses one task per core, as the default of one per file is costly."""
        paths = [escape_glob(self._root.child(name)) for name in names]
        encoded_path = regexp_replace(
            "_metadata.file_path", landed_files.SCHEME_AND_HOST, ""
        )
        path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        name = substr(
            path, lit(len(re.sub(landed_files.SCHEME_AND_HOST, "", self.path)) + 2)
        )
        with defaulting(
            self._spark,
            _LISTING_PARALLELISM_KEY,
            str(self._spark.sparkContext.defaultParallelism),
        ):
            lines = self._spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        return lines.select(
            _source_file(name),
            _part_number(name),
            "_metadata.file_block_start",
            col("value").cast("binary"),
        )

    def _folders(self, entities: Sequence[str]) -> list[str]:
        return [
            f"raw/{entity}" for entity in entities if self._root.exists(f"raw/{entity}")
        ]


def _needs_hadoop_codec() -> Column:
    return col("name").rlike(_HADOOP_CODECS) & ~col("name").rlike(_HIDDEN_FROM_SPARK)


def _part_number(name: Column) -> Column:
    """Parse the part number from a file name. Return null for the first part."""
    return regexp_extract(name, _PART_SUFFIX, 1).try_cast("bigint")


def _source_file(name: Column) -> Column:
    """Derive the source file name by unescaping a part's name and stripping its part suffix."""
    for unescaped, escaped in _ESCAPES.items():
        name = replace(name, lit(escaped), lit(unescaped))
    return regexp_replace(name, _PART_SUFFIX, "")
