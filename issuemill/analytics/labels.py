"""Label reports. Label ids are repository-specific, so cross-repository reports group by the normalized name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    posexplode,
    size,
    sort_array,
    trim,
)

from issuemill.functions.text import ascii_lower
from issuemill.operators.combine import lookup_join
from issuemill.sources.scratch import materialize_with_metrics


def with_label_names(issues: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each issue's ``label_ids`` with distinct, sorted, trimmed and lowercased ``label_names``.

    All other columns are replicated and shuffled once per label, so keep the input narrow.
    """
    names = labels.select("label_id", ascii_lower(trim("name")).alias("label_name"))
    other_cols = issues.drop("label_ids").columns
    return (
        lookup_join(
            issues.select(*other_cols, explode_outer("label_ids").alias("label_id")),
            names,
            "label_id",
        )
        .groupBy(*other_cols)
        .agg(sort_array(collect_set("label_name")).alias("label_names"))
    )


def explode_label_names(issues: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per issue and ``label_name``."""
    return (
        with_label_names(issues, labels)
        .withColumn("label_name", explode("label_names"))
        .drop("label_names")
    )


def compute_cooccurrence(issues: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of label names that appear on the same issue.

    To avoid a self-join, issues are first counted per label set and each set is exploded once. The cost of generating
    pairs is therefore independent of how many issues share a set, and every generated pair contributes to the result.
    """
    label_sets, issue_count = materialize_with_metrics(
        with_label_names(issues, labels)
        .groupBy("label_names")
        .agg(count("*").alias("issues")),
        F.sum("issues"),
    )
    exploded = label_sets.select(
        "*", posexplode("label_names").alias("index", "label_a")
    )
    remaining_names = F.slice("label_names", col("index") + 2, size("label_names"))
    pairs = (
        exploded.select("label_a", explode(remaining_names).alias("label_b"), "issues")
        .groupBy("label_a", "label_b")
        .agg(F.sum("issues").alias("issues_both"))
    )
    totals = exploded.groupBy("label_a").agg(F.sum("issues").alias("issues_a"))
    lift = (
        col("issues_both")
        * float(issue_count or 0)
        / (col("issues_a").cast("double") * col("issues_b"))
    )
    return lookup_join(
        lookup_join(pairs, totals, "label_a"),
        totals.toDF("label_b", "issues_b"),
        "label_b",
    ).select(
        "label_a", "label_b", "issues_both", "issues_a", "issues_b", lift.alias("lift")
    )
