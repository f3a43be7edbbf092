"""Enrichment queries. A dataset's ``issues_enrich`` is the existing log; ``model_replies`` has responses to replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from issuemill.enrichment import job, oversight, verdicts
from issuemill.enrichment.classifiers import (
    Classifier,
    KeywordClassifier,
    ReplayClassifier,
    RemoteModel,
    create_hosted_classifier,
)
from issuemill.models import silver
from issuemill.models.entities import ISSUES
from issuemill.operators.combine import union_all
from issuemill.sources.dataset import Dataset
from issuemill.sources.http import HttpClient, Send, ServiceError, send_over_network
from issuemill.sources.warehouse import Warehouse

MODEL_CONFIG_PREFIX = "spark.issuemill.model"


def enrich_pending_issues(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Classify every issue not yet in the enrichment log and return the appended verdicts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    job.bootstrap_log(warehouse, dataset.table("issues_enrich"))
    classifier = classifier or ReplayClassifier(dataset.table("model_replies"))
    return job.enrich(warehouse, _load_issue_texts(dataset), classifier).verdicts


def enrich_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model_url: str | None = None,
    model_name: str | None = None,
    token_variable: str | None = None,
    tasks: int = RemoteModel.tasks,
    calls_per_task: int = RemoteModel.calls_per_task,
    chunk_size: int = RemoteModel.chunk_size,
    send: Send = send_over_network,
) -> DataFrame:
    """Classify every pending issue with a hosted LLM and return the appended verdicts.

    The URL, model name and token variable default to the Spark config values spark.issuemill.model.url,
    spark.issuemill.model.name and spark.issuemill.model.tokenVariable.
    """
    model_url = model_url or spark.conf.get(f"{MODEL_CONFIG_PREFIX}.url", None)
    model_name = model_name or spark.conf.get(f"{MODEL_CONFIG_PREFIX}.name", None)
    if not (model_url and model_name):
        raise ServiceError("A hosted model needs an address and a name.")
    client = HttpClient(
        token_variable or spark.conf.get(f"{MODEL_CONFIG_PREFIX}.tokenVariable", None),
        send=send,
    )
    options = {
        "tasks": tasks,
        "calls_per_task": calls_per_task,
        "chunk_size": chunk_size,
    }
    return enrich_pending_issues(
        spark,
        data_dir,
        warehouse_dir,
        create_hosted_classifier(model_url, model_name, client, **options),
    )


def enrich_retry_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Run the enrichment job several times and report the number of calls made for each pending issue."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    job.bootstrap_log(warehouse, dataset.table("issues_enrich"))
    issues = _load_issue_texts(dataset)
    responses = dataset.table("model_replies")
    attempts = union_all(
        job.enrich(warehouse, issues, ReplayClassifier(responses, run + 1)).rows
        for run in range(runs)
    )
    return attempts.groupBy("issue_id").agg(
        when(bool_or(col("outcome") == "valid"), "enriched")
        .otherwise("pending")
        .alias("status"),
        count("*").cast("int").alias("calls"),
        F.max("severity").alias("severity"),
        F.max("confidence").alias("confidence"),
    )


def mart_issues_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify the pending issues, then publish the full enrichment log as the enriched mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    enrich_pending_issues(spark, data_dir, warehouse.path)
    return job.publish(warehouse)


def enrich_next_batch(
    spark: SparkSession, data_dir: str, batch_size: int = 10
) -> DataFrame:
    """Select the next batch of unclassified issues, to limit the cost of a single run."""
    dataset = Dataset(spark, data_dir)
    return job.select_next_batch(
        job.get_pending_issues(
            _load_issue_texts(dataset), dataset.table("issues_enrich")
        ),
        batch_size,
    )


def enrich_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier prompt for every unclassified issue."""
    dataset = Dataset(spark, data_dir)
    pending = job.get_pending_issues(
        _load_issue_texts(dataset), dataset.table("issues_enrich")
    )
    return pending.select("issue_id", verdicts.build_prompt().alias("prompt"))


def classifier_reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw classifier response, returning its parsed verdict or its validation error."""
    responses = Dataset(spark, data_dir).table("model_replies")
    return verdicts.with_verdicts(responses).select(
        "call_id", "issue_id", "outcome", *verdicts.VERDICT_TYPES
    )


def classify_severity_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all issues offline, using keyword rules instead of a hosted model."""
    results = job.classify(
        _load_issue_texts(Dataset(spark, data_dir)), KeywordClassifier()
    )
    return results.rows.select("issue_id", *verdicts.VERDICT_TYPES, "model_name")


def enrichment_outdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues whose text has changed since they were classified."""
    dataset = Dataset(spark, data_dir)
    return oversight.find_outdated_verdicts(
        _load_issue_texts(dataset), dataset.table("issues_enrich")
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure severity agreement between new responses and the logged verdicts for the same issues."""
    dataset = Dataset(spark, data_dir)
    return oversight.compute_model_agreement(
        dataset.table("issues_enrich"), dataset.table("model_replies")
    )


def enrichment_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25
) -> DataFrame:
    """Draw a deterministic sample of classified issues, stratified by model and severity, for manual review."""
    return oversight.draw_audit_sample(
        Dataset(spark, data_dir).table("issues_enrich"), per_stratum
    )


def _load_issue_texts(dataset: Dataset) -> DataFrame:
    return silver.current(dataset.bronze, ISSUES, "title", "body")
