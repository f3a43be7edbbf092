"""The input dataset for all queries: a folder of Parquet tables, each named ``TABLE.parquet``.

A warehouse folder can also be opened as a dataset, exposing its bronze tables and enrichment log for batch reads.
"""

from pyspark.sql import DataFrame, SparkSession

from issuemill.session import configure
from issuemill.sources.bronze import BRONZE_SCHEMA, Bronze, BronzeStream
from issuemill.sources.files import Folder
from issuemill.sources.warehouse import LOG_SCHEMA, Warehouse

SCHEMAS = {
    "bronze_issues": BRONZE_SCHEMA,
    "bronze_comments": BRONZE_SCHEMA,
    "bronze_labels": BRONZE_SCHEMA,
    "bronze_milestones": BRONZE_SCHEMA,
    "landing_lines": "source_file string, modified_at timestamp_ntz, line_no bigint, line_bytes binary",
    "api_pages": (
        "request_id bigint, repository string, run_no int, endpoint string, page_no int, http_status int,"
        " response_body string"
    ),
    "issues_enrich": LOG_SCHEMA,
    "model_replies": (
        "call_id bigint, issue_id string, attempt_no int, model_name string, replied_at timestamp, reply_text string"
    ),
}

STREAM_BATCH_BYTES_PER_CORE = 128 << 20


class Dataset:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = configure(spark)
        self._root = Folder(spark, path)
        self._cores = spark.sparkContext.defaultParallelism
        self._warehouse = (
            Warehouse(spark, path) if self._root.exists("bronze") else None
        )

    @property
    def bronze(self) -> Bronze:
        """A snapshot of bronze. Each table's files are listed once, so every scan in a job sees the same rows."""
        return (
            self._warehouse.bronze if self._warehouse else Bronze(self._payloads)
        ).snapshot()

    @property
    def bronze_stream(self) -> BronzeStream:
        return BronzeStream(
            lambda entity: self.stream(f"bronze_{entity}"),
            at_rest=Bronze(self._payloads),
        )

    def table(self, name: str) -> DataFrame:
        if self._warehouse and name == "issues_enrich":
            return self._warehouse.enrichment_log.read()
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            self._root.child(f"{name}.parquet")
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and new files in micro-batches of bounded size."""
        reader = self._spark.readStream.schema(SCHEMAS[name]).options(
            maxBytesPerTrigger=self._cores * STREAM_BATCH_BYTES_PER_CORE,
            # By default Spark ignores a new file whose modification time is over a week older than the latest file's.
            maxFileAge="36500d",
        )
        # The file stream source treats a plain path as a directory. A glob pattern can also match a single file.
        return reader.parquet(self._root.child(f"{{{name}.parquet}}"))

    def _payloads(self, entity: str) -> DataFrame:
        return self.table(f"bronze_{entity}")
