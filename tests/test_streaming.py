"""Tests that streaming queries match their batch equivalents despite out-of-order input and mid-batch interruption."""

from random import Random

import pytest

from issuemill.catalog import QUERIES
from issuemill.sources.dataset import Dataset
from issuemill.streaming.star_schema import start_fact_issues
from tests.builders import append_to_dataset, issue, loaded
from tests.comparison import tuples
from tests.messy import generate_messy_tables

# Number of tables each stream writes per micro-batch.
STREAMS = {
    "stream_bronze_ingest": 1,
    "stream_fact_issues": 1,
    "stream_fact_comments": 3,
    "stream_dim_users": 1,
    "stream_backlog_daily": 3,
    "stream_state_transitions": 1,
    "stream_comment_volume": 1,
    "stream_discussion_sessions": 1,
    "stream_enrich_new_issues": 2,
}


@pytest.fixture(autouse=True)
def few_state_stores(set_conf):
    """Reduce shuffle partitions, since a stream opens one state store per partition every time it starts."""
    set_conf({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def deliveries() -> list[dict[str, list[tuple]]]:
    """Split the streaming tables into three randomly ordered batches, with the static tables in the first batch."""
    tables = generate_messy_tables(seed=2)
    streaming_tables = {
        name: tables.pop(name)
        for name in ("bronze_issues", "bronze_comments", "landing_lines")
    }
    for rows in streaming_tables.values():
        Random(2).shuffle(rows)
    first_batch, *later_batches = (
        {name: rows[i::3] for name, rows in streaming_tables.items()} for i in range(3)
    )
    return [first_batch | tables, *later_batches]


def test_running_stream_ingests_new_files_and_late_rows_do_not_overwrite_newer_rows(
    spark, warehouse, tmp_path
):
    data_dir = tmp_path / "data"
    dataset = Dataset(
        spark,
        append_to_dataset(data_dir, bronze_issues=loaded(2, issue(1, state="closed"))),
    )
    query = start_fact_issues(
        warehouse, dataset.bronze_stream, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_to_dataset(data_dir, bronze_issues=loaded(1, issue(1), issue(2)))
        # Wait twice: the first call may return after a trigger that listed the directory before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(warehouse.gold("fact_issues").read(), "issue_id", "state") == [
        ("1", "closed"),
        ("2", "open"),
    ]


def test_tie_break_across_batches_selects_max_payload_without_storing_it_in_state(
    spark, warehouse, tmp_path
):
    for marker, title in (("b", "second"), ("c", "greatest"), ("a", "third")):
        payload = {"unread": f"only in the payload {marker}"} | issue(1, title=title)
        fact_df = QUERIES["stream_fact_issues"](
            spark,
            append_to_dataset(tmp_path, bronze_issues=loaded(1, payload)),
            warehouse.path,
        )
    assert tuples(fact_df, "title") == [("greatest",)]
    (state,) = (
        spark.read.format("statestore")
        .load(warehouse.progress("fact_issues"))
        .collect()
    )
    assert (
        "only in the payload" not in str(state)
        and str(state).count("Something is off") == 1
    )
