"""Enrichment job: classify the issues missing from the enrichment log and append the valid verdicts.

The log alone determines which issues are pending. A logged issue is never reclassified, even after an edit; an issue
with an invalid response is not logged and so stays pending.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from issuemill.enrichment.classifiers import Classifier
from issuemill.enrichment.verdicts import VERDICT_TYPES, with_verdicts
from issuemill.operators.combine import with_shuffle_hint
from issuemill.sources.http import ServiceError
from issuemill.sources.scratch import Slot, staged
from issuemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class Answers:
    """Validated classifier responses from a single run, one row per submitted issue."""

    rows: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """The valid responses, in the enrichment log schema."""
        return self.rows.filter(col("outcome") == "valid").select(
            "issue_id",
            "title",
            "body",
            *VERDICT_TYPES,
            "model_name",
            col("replied_at").alias("enriched_at"),
        )

    @property
    def failures(self) -> DataFrame:
        return self.rows.filter(col("outcome") != "valid").select(
            "issue_id", "outcome", "reply_text", "error", "model_name", "replied_at"
        )


def bootstrap_log(warehouse: Warehouse, seed_log: DataFrame) -> None:
    """Initialize the enrichment log from ``seed_log`` if the warehouse does not have one yet."""
    if not warehouse.enrichment_log.exists():
        warehouse.enrichment_log.append(seed_log)


def get_pending_issues(issues: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the ID, title and body of the issues that have no row in ``processed``."""
    processed_ids = with_shuffle_hint(processed.select("issue_id").distinct())
    return issues.select("issue_id", "title", "body").join(
        processed_ids, "issue_id", "left_anti"
    )


def select_next_batch(
    pending: DataFrame, batch_size: int, failures: DataFrame | None = None
) -> DataFrame:
    """Select the next pending issues by ID. Those with prior ``failures`` sort last to avoid starving the rest."""
    ids = pending.select("issue_id")
    sort_keys = ["issue_id"]
    if failures is not None:
        ids = ids.join(failures.groupBy("issue_id").count(), "issue_id", "left")
        sort_keys = [asc_nulls_first("count"), *sort_keys]
    return pending.join(
        ids.orderBy(*sort_keys).limit(batch_size), "issue_id", "left_semi"
    )


def classify(issues: DataFrame, classifier: Classifier) -> Answers:
    """Classify every issue. The result is lazy, so each action on it calls the classifier again."""
    return Answers(
        with_verdicts(classifier.ask(issues.select("issue_id", "title", "body")))
    )


def enrich(
    warehouse: Warehouse,
    issues: DataFrame,
    classifier: Classifier,
    batch_size: int | None = None,
    slot: Slot | None = None,
) -> Answers:
    """Classify the pending ``issues``, appending valid verdicts to the log and the rest to the failures table.

    Expensive classifiers run in chunks, and each chunk is logged before the next starts, so an interrupted run repeats
    at most one chunk of calls. Raises ``ServiceError`` if an entire chunk gets no response because the service is
    misconfigured or unavailable. Callers that run the job repeatedly pass ``slot`` to reuse a response checkpoint.
    """
    pending = get_pending_issues(issues, warehouse.enrichment_log.read())
    if batch_size is not None:
        pending = select_next_batch(
            pending, batch_size, warehouse.enrichment_failures.read()
        )
    slot = slot or Slot(warehouse.spark)
    chunks = _iter_chunks(pending, getattr(classifier, "chunk_size", None))
    chunk_checkpoint = Slot(warehouse.spark)
    responses = _classify_and_log(warehouse, next(chunks), classifier, slot)
    for chunk in chunks:
        responses = slot.extend(
            _classify_and_log(warehouse, chunk, classifier, chunk_checkpoint)
        )
    chunk_checkpoint.clear()
    return Answers(responses)


def publish(warehouse: Warehouse) -> DataFrame:
    """Overwrite the enriched mart with the full, unmodified enrichment log."""
    return warehouse.enriched_mart.replace(warehouse.enrichment_log.read())


def _iter_chunks(issues: DataFrame, chunk_size: int | None) -> Iterator[DataFrame]:
    """Yield one or more chunks. Issues are staged in hash order so that each range scan benefits from data skipping."""
    if chunk_size is None:
        yield issues
        return
    bucket = pmod(xxhash64("issue_id"), lit(_HASH_BUCKETS))
    with staged(
        issues.sparkSession, issues.withColumn("lot", bucket).orderBy("lot")
    ) as staged_issues:
        num_chunks = max(1, ceil(staged_issues.count() / chunk_size))
        for i in range(num_chunks):
            yield staged_issues.filter(
                col("lot").between(
                    i * _HASH_BUCKETS // num_chunks,
                    (i + 1) * _HASH_BUCKETS // num_chunks - 1,
                )
            )


def _classify_and_log(
    warehouse: Warehouse, issues: DataFrame, classifier: Classifier, slot: Slot
) -> DataFrame:
    """Classify a chunk and write its verdicts and failures, checkpointing first to avoid repeating billed calls."""
    responses, total_count, failure_count, response_count, service_error = slot.store(
        classify(issues, classifier).rows,
        count("*"),
        count_if(col("outcome") != "valid"),
        count("reply_text"),
        F.min(when(col("error").startswith(ServiceError.__name__), col("error"))),
    )
    if service_error and not response_count:
        raise ServiceError(
            f"None of {total_count} issue(s) got a reply: {service_error}"
        )
    if failure_count < total_count:
        warehouse.enrichment_log.append(Answers(responses).verdicts)
    if failure_count:
        warehouse.enrichment_failures.append(Answers(responses).failures)
        log.warning(
            "%d of %d issues got no valid verdict; see the table enrichment_failures",
            failure_count,
            total_count,
        )
    return responses
