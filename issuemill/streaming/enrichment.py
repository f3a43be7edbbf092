"""Streaming classification of new issues."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from issuemill.enrichment import job
from issuemill.enrichment.classifiers import Classifier
from issuemill.models import silver
from issuemill.models.entities import ISSUES
from issuemill.sources.bronze import Bronze
from issuemill.sources.scratch import Slot
from issuemill.sources.warehouse import Warehouse
from issuemill.streaming import runner


def start_enrichment(
    warehouse: Warehouse,
    bronze: Bronze,
    classifier: Classifier,
    every: str | None = None,
) -> StreamingQuery:
    """Classify each issue once, recording the outcome in the enrichment log or the failures table.

    These two tables are the only state the stream needs: an issue in either one is skipped on later updates and
    micro-batch replays. Retrying failed issues is left to the batch job.
    """
    issue_checkpoint = Slot(warehouse.spark)
    response_checkpoint = Slot(warehouse.spark)

    def classify_new_issues(batch_df: DataFrame, _: str) -> None:
        issues = silver.current(
            Bronze(lambda entity: batch_df),
            ISSUES,
            "title",
            "body",
            slot=issue_checkpoint,
        )
        pending_issues = job.get_pending_issues(
            issues, warehouse.enrichment_failures.read()
        )
        job.enrich(warehouse, pending_issues, classifier, slot=response_checkpoint)

    return runner.start(
        warehouse, "enrichment", bronze.table(ISSUES.name), classify_new_issues, every
    )
