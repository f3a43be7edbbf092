"""Restore a landing folder from its line archive to replay past loads.

The archive has one row per ``source_file``, version (``modified_at``) and ``line_no``, with the raw ``line_bytes``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, max_by

from issuemill.functions.dates import load_time
from issuemill.operators.combine import lookup_join, with_shuffle_hint
from issuemill.sources.landing import Landing, is_entity_file
from issuemill.sources.scratch import materialize_with_metrics

LINES_PER_PART = 25_000


class LandingArchive:
    """Replays archived file versions in chronological order into ``landing`` (a new scratch folder by default)."""

    def __init__(
        self,
        lines: DataFrame,
        lines_per_part: int = LINES_PER_PART,
        landing: Landing | None = None,
    ):
        self.landing = landing or Landing(lines.sparkSession)
        self._lines = lines
        self._lines_per_part = lines_per_part
        self._restored_until: datetime | None = None
        versions = (
            lines.groupBy("source_file", "modified_at")
            .agg(
                F.min("line_no").alias("first_line"),
                F.max("line_no").alias("last_line"),
            )
            .filter(is_entity_file(col("source_file")))
        )
        is_multipart = col("last_line") - col("first_line") >= lines_per_part
        self._versions, self._long_version_count = materialize_with_metrics(
            versions, count_if(is_multipart)
        )

    def versions_at(self, cutoff: datetime = datetime.max) -> DataFrame:
        """Return the latest version of each file before ``cutoff``."""
        return (
            self._versions.filter(col("modified_at") < load_time(cutoff))
            .groupBy("source_file")
            .agg(
                F.max("modified_at").alias("modified_at"),
                max_by("first_line", "modified_at").alias("first_line"),
            )
        )

    def restore(self, cutoff: datetime = datetime.max) -> Landing:
        """Restore the folder to its state just before ``cutoff``. Unchanged files are not rewritten."""
        versions = self.versions_at(cutoff)
        lines = self._lines.filter(col("modified_at") < load_time(cutoff))
        if self._restored_until:
            lines = lines.filter(col("modified_at") >= load_time(self._restored_until))
        part_index = floor((col("line_no") - col("first_line")) / self._lines_per_part)
        parts = lookup_join(
            lines, with_shuffle_hint(versions), ["source_file", "modified_at"], "inner"
        ).select(
            part_index.alias("part"),
            col("source_file").alias("file_name"),
            col("line_no").alias("position"),
            col("line_bytes").alias("line"),
        )
        self.landing.write(parts, has_later_parts=self._long_version_count > 0)
        self._restored_until = cutoff
        return self.landing
