"""Suggest labels using word-to-label association rules.

A label's score for an issue is its highest rule score across the issue's words. A label outside the top k for all of
those words cannot be in the issue's top k, so pruning to k rules per word is lossless. Scoring cost therefore scales
with text volume regardless of label cardinality, and the model is an ordinary table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    try_divide,
)

from issuemill.learning.features import distinct_words
from issuemill.operators.combine import lookup_join
from issuemill.operators.ranking import top_per_group

# Appended to every issue's terms. Its rules are the most frequent labels, which act as a fallback for unusual text.
_BIAS_TERM = ""

# Pseudocount of unlabeled issues added to each word's frequency, which discounts rules for rare words.
_SMOOTHING = 5


def extract_terms() -> Column:
    return array_append(distinct_words(), _BIAS_TERM).alias("terms")


def get_candidate_labels(issues: DataFrame, min_issues: int) -> DataFrame:
    """Return each ``label_name`` used on at least ``min_issues`` issues."""
    label_counts = (
        issues.select(explode("label_names").alias("label_name"))
        .groupBy("label_name")
        .count()
    )
    return label_counts.filter(col("count") >= min_issues).drop("count")


def learn_rules(issues: DataFrame, candidates: DataFrame, top_k: int) -> DataFrame:
    """Learn the ``top_k`` candidate labels for each ``word`` from ``terms`` and ``label_names``."""
    label_name = explode("label_names").alias("label_name")
    occurrences = issues.select(explode("terms").alias("word"), "label_names")
    word_counts = occurrences.groupBy("word").agg(count("*").alias("with_word"))
    word_label_pairs = occurrences.select("word", label_name)
    pair_counts = word_label_pairs.groupBy("word", "label_name").agg(
        count("*").alias("with_both")
    )
    rules = lookup_join(
        lookup_join(pair_counts, candidates, "label_name", "left_semi"),
        word_counts,
        "word",
    ).select(
        "word",
        "label_name",
        (col("with_both") / (col("with_word") + _SMOOTHING)).alias("score"),
    )
    return _select_top_labels(rules, "word", top_k).drop("place")


def predict_labels(issues: DataFrame, rules: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` labels for each issue's ``terms``, with their rank (``place``) and ``score``."""
    scores = (
        lookup_join(
            issues.select("issue_id", explode("terms").alias("word")),
            rules,
            "word",
            "inner",
        )
        .groupBy("issue_id", "label_name")
        .agg(F.max("score").alias("score"))
    )
    return _select_top_labels(scores, "issue_id", top_k).select(
        "issue_id", "place", "label_name", "score"
    )


def compute_hit_rate(
    suggestions: DataFrame, issues: DataFrame, candidates: DataFrame
) -> float | None:
    """Compute the top-1 hit rate over issues that have suggestions and at least one label in ``candidates``."""
    actual_labels = issues.select(
        "issue_id", explode("label_names").alias("label_name")
    )
    top_suggestions = suggestions.filter(col("place") == 1).select(
        "issue_id", col("label_name").alias("suggested")
    )
    evaluation_pairs = lookup_join(
        actual_labels, candidates, "label_name", "left_semi"
    ).join(top_suggestions, "issue_id")
    hits = count_if(col("label_name") == col("suggested"))
    return evaluation_pairs.agg(try_divide(hits, count_distinct("issue_id"))).first()[0]


def _select_top_labels(scores: DataFrame, key: str, top_k: int) -> DataFrame:
    return top_per_group(scores, [key], [desc("score"), "label_name"], top_k)
