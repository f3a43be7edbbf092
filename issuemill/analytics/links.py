"""Analytics on the issue and user graphs built from comments and mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from issuemill.functions.text import sibling_url
from issuemill.models.facts import deduplicate_issues_by_url
from issuemill.operators import graphs
from issuemill.operators.combine import lookup_join, with_shuffle_hint, union_all
from issuemill.operators.ranking import greatest_per_group
from issuemill.sources.scratch import materialize

MENTION_PATTERN = r"#([0-9]+)"
DUPLICATE_PATTERN = f"(?i)duplicate of {MENTION_PATTERN}"


def resolve_duplicate_roots(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """For each issue marked as a duplicate, return its latest target and the root issue of its duplicate chain."""
    urls = issues.select("issue_url").dropna().distinct()
    mentions = comments.select(
        col("issue_url").alias("source"),
        regexp_extract("body", DUPLICATE_PATTERN, 1).alias("number"),
        "created_at",
        "comment_id",
    ).filter(col("number") != "")
    latest = greatest_per_group(
        _resolve_mention_links(urls, mentions),
        ["source"],
        ["created_at", "comment_id"],
        ["target"],
    )
    return graphs.find_chain_roots(latest).select(
        col("source").alias("issue_url"),
        col("target").alias("target_url"),
        col("root").alias("root_url"),
        col("hops").cast("int"),
    )


def find_mention_components(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Assign each issue URL to its connected component in the ``#NUMBER`` mention graph.

    Each component is identified by its smallest URL.
    """
    numbers = regexp_extract_all("body", lit(MENTION_PATTERN)).alias("numbers")
    issue_mentions = materialize(issues.select("issue_url", numbers))
    urls = issue_mentions.select("issue_url").dropna().distinct()
    mentions = union_all(
        [issue_mentions, comments.select("issue_url", numbers)]
    ).select(col("issue_url").alias("source"), explode("numbers").alias("number"))
    components = graphs.connected_components(
        _resolve_mention_links(urls, mentions)
    ).toDF("issue_url", "group_url")
    sizes = with_shuffle_hint(
        components.groupBy("group_url").agg((count("*") + 1).alias("group_size"))
    )
    group_url = coalesce("group_url", "issue_url")
    grouped = urls.join(with_shuffle_hint(components), "issue_url", "left").withColumn(
        "group_url", group_url
    )
    return (
        lookup_join(grouped, sizes, "group_url")
        .fillna(1, "group_size")
        .select("issue_url", "group_url", "group_size")
    )


def compute_user_pagerank(
    issues: DataFrame,
    comments: DataFrame,
    iteration_count: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute user PageRank over edges from commenter to issue author, weighted by comment count."""
    authors = deduplicate_issues_by_url(issues, "user_id").select(
        "issue_url", col("user_id").alias("target")
    )
    comment_counts = comments.groupBy(
        "issue_url", col("user_id").alias("source")
    ).count()
    edges = (
        lookup_join(comment_counts, authors, "issue_url", "inner")
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    return graphs.page_rank(edges, iteration_count, damping).toDF(
        "user_id", "score", "comments_received"
    )


def _resolve_mention_links(urls: DataFrame, mentions: DataFrame) -> DataFrame:
    """Resolve each ``number`` to a ``target`` URL, dropping self-links and links with an endpoint not in ``urls``."""
    links = mentions.withColumn("target", sibling_url("source", "number")).filter(
        col("source") != col("target")
    )
    for endpoint in ("source", "target"):
        links = lookup_join(
            links, with_shuffle_hint(urls.toDF(endpoint)), endpoint, "left_semi"
        )
    return links
