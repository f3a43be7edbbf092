"""Data quality checks and audits for a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from issuemill.models import silver
from issuemill.models.entities import COMMENTS, ENTITIES, ISSUES
from issuemill.operators.combine import union_all
from issuemill.quality import audits, checks, reconciliation, star_schema
from issuemill.sources.dataset import Dataset
from issuemill.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all 35 key and relationship checks and count the failures of each.

    Failed checks are logged. With ``strict`` they also raise ``ChecksFailedError``, after all checks have run.
    """
    models = star_schema.key_columns(spark, Dataset(spark, data_dir).bronze)
    report = star_schema.run_checks(Warehouse(spark, warehouse_dir), models)
    if strict:
        report.raise_if_failed()
    return report.results


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values of the star schema that have no parent row."""
    models = star_schema.key_columns(spark, Dataset(spark, data_dir).bronze)
    return checks.find_violations(models, star_schema.RELATIONSHIP_CHECKS).select(
        "model",
        "column_name",
        col("value").alias("missing_value"),
        col("row_count").alias("child_rows"),
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids in silver, distinguishing re-extracted records from duplicates within a single load."""
    bronze = Dataset(spark, data_dir).bronze
    return union_all(audits.find_duplicate_ids(bronze, entity) for entity in ENTITIES)


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null record id or author id by source file and load."""
    bronze = Dataset(spark, data_dir).bronze
    return union_all(audits.count_missing_ids(bronze, entity) for entity in ENTITIES)


def silver_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload values that would fail a strict cast."""
    bronze = Dataset(spark, data_dir).bronze
    return union_all(audits.find_cast_failures(bronze, entity) for entity in ENTITIES)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and value types per load to detect schema drift (new or mistyped fields)."""
    bronze = Dataset(spark, data_dir).bronze
    entity_dfs = (
        bronze.table(entity.name).withColumn("entity", lit(entity.name))
        for entity in ENTITIES
    )
    return audits.profile_fields(union_all(entity_dfs))


def landing_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file line that a load would skip, reject or repair, with its position in the file."""
    return audits.audit_lines(Dataset(spark, data_dir).table("landing_lines"))


def comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues whose loaded comment count differs from the tracker's, a sign of truncated or stale extracts."""
    bronze = Dataset(spark, data_dir).bronze
    issues = silver.current(bronze, ISSUES, "issue_url", "repository", "comments")
    return reconciliation.comment_count_mismatches(
        issues, silver.current(bronze, COMMENTS, "issue_url")
    )


def orphan_comment_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orphan comments by cause, and identify the parent issue if only its URL has changed."""
    bronze = Dataset(spark, data_dir).bronze
    comments, issues = (
        silver.current(bronze, entity, "issue_url") for entity in (COMMENTS, ISSUES)
    )
    return reconciliation.orphan_threads(
        comments, issues, silver.rows(bronze, ISSUES, "issue_id", "issue_url")
    )
