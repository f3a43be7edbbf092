"""Monitoring for logged verdicts: staleness detection, model agreement and sampling for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    equal_null,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
)

from issuemill.enrichment.verdicts import (
    SEVERITIES,
    get_latest_severities,
    with_verdicts,
)
from issuemill.operators.combine import lookup_join
from issuemill.operators.ranking import top_per_group


def find_outdated_verdicts(issues: DataFrame, enrichment_log: DataFrame) -> DataFrame:
    """Find the logged issues that were never classified with their current title and body.

    Text is compared by SHA-256 digest to avoid shuffling the issue bodies.
    """
    title_hash, body_hash = (unhex(sha2(column, 256)) for column in ("title", "body"))
    logged = enrichment_log.select(
        "issue_id",
        title_hash.alias("title_then"),
        body_hash.alias("body_then"),
        "enriched_at",
    )
    current = issues.select(
        "issue_id", title_hash.alias("title_now"), body_hash.alias("body_now")
    )
    same_title = equal_null("title_then", "title_now")
    same_body = equal_null("body_then", "body_now")
    return (
        lookup_join(logged, current, "issue_id", "inner")
        .groupBy("issue_id")
        .agg(
            bool_and(~same_title).alias("title_changed"),
            bool_and(~same_body).alias("body_changed"),
            F.max("enriched_at").alias("last_enriched_at"),
            bool_or(same_title & same_body).alias("still_fits"),
        )
        .filter(~col("still_fits"))
        .drop("still_fits")
    )


def compute_model_agreement(
    enrichment_log: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute a confusion matrix of logged severities against each model's first valid verdict for the same issues.

    ``share`` is normalized per model and logged severity, so perfect agreement gives 1 on the diagonal.
    """
    first_verdicts = (
        with_verdicts(responses)
        .filter(col("outcome") == "valid")
        .groupBy("issue_id", "model_name")
        .agg(
            min_by("severity", struct("attempt_no", "call_id")).alias(
                "replied_severity"
            )
        )
    )
    group_keys = ["model_name", "logged_severity"]
    return (
        first_verdicts.join(
            get_latest_severities(enrichment_log).toDF("issue_id", "logged_severity"),
            "issue_id",
        )
        .groupBy(*group_keys, "replied_severity")
        .agg(count("*").alias("issue_count"))
        .withColumn(
            "share",
            col("issue_count")
            / F.sum("issue_count").over(Window.partitionBy(*group_keys)),
        )
    )


def draw_audit_sample(enrichment_log: DataFrame, per_stratum: int) -> DataFrame:
    """Draw a deterministic sample of issues, stratified by model and severity, with sampling weights.

    Selects the issues whose IDs have the smallest SHA-256 digests, so the sample depends on neither row order nor seed.
    """
    stratum_keys = ["model_name", "severity"]
    population = (
        enrichment_log.filter(col("severity").isin(*SEVERITIES))
        .select(*stratum_keys, "issue_id")
        .dropna()
        .distinct()
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    sample = top_per_group(
        population, stratum_keys, [sha2("issue_id", 256)], per_stratum
    )
    return sample.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "issue_id", "stratum_size", weight.alias("weight")
    )
