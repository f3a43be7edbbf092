"""Warehouse directory layout."""

from pyspark.sql import SparkSession

from issuemill.session import configure
from issuemill.sources.bronze import BronzeStore
from issuemill.sources.files import Folder
from issuemill.sources.scratch import new_folder
from issuemill.sources.tables import Table

LOG_SCHEMA = (
    "issue_id string, title string, body string, severity string, confidence double, reasoning string,"
    " evidence string, model_name string, enriched_at timestamp"
)
FAILURE_SCHEMA = "issue_id string, outcome string, reply_text string, error string, model_name string, replied_at timestamp"

_PRIMARY_KEYS = {"fact_issues": "issue_id", "fact_comments": "comment_id"}


class Warehouse:
    """Storage for all job data and state. Without a ``path``, uses a temporary folder scoped to the application.

    * ``bronze/``: raw payloads, rejected lines and the load history.
    * ``archive/``: a compact copy of the payloads.
    * ``gold/``: the star schema and the marts.
    * ``ai/``: classification results and failures, and trained models.
    * ``audit/``: check results, the run log, model scores and quarantined rows.
    * ``state/`` and ``progress/``: state tables and checkpoints for incremental and streaming jobs.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure(spark)
        self.path = path or new_folder(spark, "warehouse").uri

    @property
    def bronze(self) -> BronzeStore:
        return BronzeStore(self.spark, f"{self.path}/bronze")

    @property
    def enrichment_log(self) -> Table:
        return self._table("ai", "issues_enrich", LOG_SCHEMA)

    @property
    def enrichment_failures(self) -> Table:
        return self._table("ai", "enrichment_failures", FAILURE_SCHEMA)

    @property
    def enriched_mart(self) -> Table:
        return self.gold("mart_issues_enriched", LOG_SCHEMA)

    def gold(self, name: str, schema: str | None = None) -> Table:
        return self._table("gold", name, schema)

    def audit(self, name: str, schema: str | None = None) -> Table:
        return self._table("audit", name, schema)

    def archive(self, name: str) -> Table:
        return self._table("archive", name)

    def state(self, name: str, schema: str | None = None) -> Table:
        return self._table("state", name, schema)

    def model(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/ai/models/{name}")

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.path}/progress/{stream_name}"

    def tables(self) -> dict[str, Table]:
        """Return all existing gold, enrichment and audit tables, keyed by name."""
        root = Folder(self.spark, self.path)
        candidates = {
            name: self._table(layer, name)
            for layer in ("gold", "ai", "audit")
            for name in root.names(layer)
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def _table(self, layer: str, name: str, schema: str | None = None) -> Table:
        return Table(
            self.spark, f"{self.path}/{layer}/{name}", schema, _PRIMARY_KEYS.get(name)
        )
