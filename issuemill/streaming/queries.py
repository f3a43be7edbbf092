"""Entry points that run each streaming job until it has processed all available data in a dataset.

When rerun with the same ``warehouse_dir``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from issuemill.enrichment.classifiers import ReplayClassifier
from issuemill.enrichment.job import bootstrap_log
from issuemill.operators.combine import lookup_join, union_all
from issuemill.sources.dataset import Dataset
from issuemill.sources.warehouse import Warehouse
from issuemill.streaming import discussions, enrichment, ingest, issue_flow, star_schema


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest lines from the landing zone into bronze exactly once, quarantining invalid lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.start_ingest(
        warehouse, Dataset(spark, data_dir).stream("landing_lines")
    ).awaitTermination()
    return ingest.loaded_versions(warehouse.bronze)


def stream_fact_issues(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the issue fact table from a stream of raw issue rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    star_schema.start_fact_issues(
        warehouse, Dataset(spark, data_dir).bronze_stream
    ).awaitTermination()
    return warehouse.gold("fact_issues").read()


def stream_fact_comments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the comment and issue streams, matching each comment to its issue regardless of arrival order."""
    warehouse = Warehouse(spark, warehouse_dir)
    star_schema.start_fact_comments(
        warehouse, Dataset(spark, data_dir).bronze_stream
    ).awaitTermination()
    return warehouse.gold("fact_comments").read()


def stream_dim_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the user dimension from the combined issue and comment streams."""
    warehouse = Warehouse(spark, warehouse_dir)
    star_schema.start_dim_users(
        warehouse, Dataset(spark, data_dir).bronze_stream
    ).awaitTermination()
    return warehouse.gold("dim_users").read()


def stream_backlog_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the daily backlog, retracting previous counts when an issue is reopened or corrected."""
    warehouse = Warehouse(spark, warehouse_dir)
    issue_flow.start_backlog(
        warehouse, Dataset(spark, data_dir).bronze_stream
    ).awaitTermination()
    return warehouse.gold("mart_backlog_daily").read()


def stream_state_transitions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive close and reopen events from a stream of issue snapshots."""
    warehouse = Warehouse(spark, warehouse_dir)
    issue_flow.start_transitions(
        warehouse, Dataset(spark, data_dir).bronze_stream
    ).awaitTermination()
    return issue_flow.read_transitions(warehouse)


def stream_comment_volume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count new comments per repository and hour, ignoring duplicate deliveries."""
    warehouse = Warehouse(spark, warehouse_dir)
    discussions.start_volume(
        warehouse, Dataset(spark, data_dir).bronze_stream
    ).awaitTermination()
    return discussions.volume_table(warehouse).read()


def stream_discussion_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group each issue's comments into discussion sessions as they arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    discussions.start_sessions(
        warehouse, Dataset(spark, data_dir).bronze_stream
    ).awaitTermination()
    return discussions.sessions_table(warehouse).read()


def stream_enrich_new_issues(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each issue only once, when it first appears in the stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_log(warehouse, dataset.table("issues_enrich"))
    classifier = ReplayClassifier(dataset.table("model_replies"))
    enrichment.start_enrichment(
        warehouse, dataset.bronze_stream, classifier
    ).awaitTermination()
    previously_enriched_ids = (
        dataset.table("issues_enrich").select("issue_id").distinct()
    )
    newly_enriched = lookup_join(
        warehouse.enrichment_log.read().dropna(subset="issue_id"),
        previously_enriched_ids,
        "issue_id",
        "left_anti",
    )
    return union_all(
        [
            newly_enriched.select(
                "issue_id", lit("enriched").alias("status"), "severity", "confidence"
            ),
            warehouse.enrichment_failures.read().select(
                "issue_id", lit("failed").alias("status")
            ),
        ]
    )
