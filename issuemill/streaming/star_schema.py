"""Streaming jobs that maintain the fact tables and the user dimension from bronze.

The state store holds the typed columns of each key's latest record, so a micro-batch emits the current record
regardless of arrival order. Upserting these records is idempotent, which makes replays safe. Spark does not support
state schema evolution here, so a fact stream restarted after a column is added runs from a new checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, equal_null, explode, struct
from pyspark.sql.streaming import StreamingQuery

from issuemill.models import facts, silver
from issuemill.models.added_columns import with_added_columns
from issuemill.models.entities import COMMENTS, ISSUES
from issuemill.operators.combine import lookup_join, union_all, upsert
from issuemill.sources.bronze import BronzeStream
from issuemill.sources.scratch import Slot
from issuemill.sources.warehouse import Warehouse
from issuemill.streaming import runner


def start_fact_issues(
    warehouse: Warehouse, bronze: BronzeStream, every: str | None = None
) -> StreamingQuery:
    def upsert_issues(issues: DataFrame, label: str) -> None:
        warehouse.gold("fact_issues").merge(
            facts.build_fact_issues(issues), ["issue_id"], label
        )

    entity = with_added_columns(warehouse, ISSUES)
    selector = silver.LatestRecordSelector(entity, [*facts.ISSUE_INPUTS, *entity.added])
    return runner.start_latest(
        warehouse,
        "+".join(["fact_issues", *entity.added]),
        bronze,
        selector,
        upsert_issues,
        every,
    )


def start_dim_users(
    warehouse: Warehouse, bronze: BronzeStream, every: str | None = None
) -> StreamingQuery:
    def upsert_users(users: DataFrame, _: str) -> None:
        warehouse.gold("dim_users").merge(users, ["user_id"])

    return runner.start(
        warehouse, "dim_users", silver.users(bronze), upsert_users, every
    )


def start_fact_comments(
    warehouse: Warehouse, bronze: BronzeStream, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fact_comments``, joining comments to issues on the current issue URL regardless of arrival order.

    Spark's stream-stream joins are append-only, but a match must be retracted when an issue's URL changes. Each
    micro-batch is therefore joined with two state tables that map issues and comments to their issue URLs.
    """
    entity = with_added_columns(warehouse, COMMENTS)
    selectors = {
        "issue": silver.LatestRecordSelector(ISSUES, ["issue_url"]),
        "comment": silver.LatestRecordSelector(
            entity, [*facts.COMMENT_INPUTS, *entity.added]
        ),
    }
    checkpoints = {side: Slot(warehouse.spark) for side in selectors}

    def upsert_comments(batch_df: DataFrame, label: str) -> None:
        issues, comments = (
            selector.settle(
                batch_df.filter(f"{side} is not null").select(f"{side}.*"),
                bronze.at_rest,
                checkpoints[side],
            )
            for side, selector in selectors.items()
        )
        _resolve_comment_issue_ids(warehouse, issues, comments, label)

    combined_df = union_all(
        selector.leaders(bronze).select(struct("*").alias(side))
        for side, selector in selectors.items()
    )
    stream_name = "+".join(["fact_comments", *entity.added])
    return runner.start(
        warehouse,
        stream_name,
        combined_df,
        runner.with_materialized_batch(warehouse, upsert_comments),
        every,
    )


def _resolve_comment_issue_ids(
    warehouse: Warehouse, issues: DataFrame, incoming_comments: DataFrame, label: str
) -> None:
    """Resolve issue IDs for incoming comments and those affected by URL changes, and upsert the results.

    Only URLs affected by the micro-batch are grouped and joined. Issue URLs are committed last so that a replay can
    still detect which ones changed.
    """
    fact_table = warehouse.gold("fact_comments")
    issue_urls = warehouse.state("issue_urls", "issue_id string, issue_url string")
    comment_urls = warehouse.state("comment_urls")

    comments = incoming_comments
    affected_urls = incoming_comments.select("issue_url")
    if fact_table.exists() and comment_urls.exists():
        changed_urls = _changed_urls(
            issues, issue_urls.read_matching(issues.select("issue_id"))
        )
        affected_comments = lookup_join(
            comment_urls.read(), changed_urls, "issue_url", "left_semi"
        )
        existing_comments = fact_table.read_matching(
            affected_comments.select("comment_id")
        ).join(affected_comments, "comment_id")
        comments = upsert(existing_comments, incoming_comments, ["comment_id"]).select(
            *incoming_comments.columns
        )
        affected_urls = affected_urls.union(changed_urls)

    issue_lookup = upsert(
        lookup_join(
            issue_urls.read(), affected_urls.distinct(), "issue_url", "left_semi"
        ),
        issues,
        ["issue_id"],
    )
    fact_table.merge(
        facts.build_fact_comments(comments, issue_lookup), ["comment_id"], label
    )
    comment_urls.merge(
        incoming_comments.select("comment_id", "issue_url"), ["comment_id"], label
    )
    issue_urls.merge(issues, ["issue_id"], label)


def _changed_urls(issues: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Return the distinct old and new URLs of issues whose URL was added, changed or removed."""
    return (
        issues.join(
            stored_urls.withColumnRenamed("issue_url", "stored_url"), "issue_id", "left"
        )
        .filter(~equal_null("issue_url", "stored_url"))
        .select(explode(array("issue_url", "stored_url")).alias("issue_url"))
        .distinct()
    )
