"""Tests for standalone merges and orphan repair: the data they read and their handling of edge-case rows."""

from issuemill.models import silver
from issuemill.models.entities import COMMENTS, ISSUES
from issuemill.plans import merges, queries
from tests.builders import make_bronze, comment, day, issue, loaded, write_dataset
from tests.comparison import tuples


def test_issue_and_comment_merges_parse_new_issues_once_per_run(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic data with intentional null IDs, null URLs, null payloads, timestamp ties and duplicates.
    reactions = {"reactions": {"total_count": 4}}
    issues = loaded(1, issue(1), issue(1), issue(3, url=None), None, None) + loaded(
        2, issue(2, **reactions)
    )
    tied_comments = [comment(21, issue_id, **reactions) for issue_id in (1, 2, 1)]
    comments = loaded(1, comment(20, 1), comment(22, 3, issue_url=None)) + loaded(
        2, *tied_comments, comment(None, 1)
    )
    data_dir = write_dataset(
        tmp_path / "data", bronze_issues=issues, bronze_comments=comments
    )
    parsed_entities = []
    original_extracted = silver.extracted
    monkeypatch.setattr(
        silver,
        "extracted",
        lambda *args: parsed_entities.append(args[1].name) or original_extracted(*args),
    )
    result_df = queries.facts_schema_evolution(
        spark, data_dir, warehouse.path, run_times=(day(2), day(3), day(4))
    )
    expected_counts = [
        ("1", None),
        ("2", 4),
        ("20", None),
        ("21", 4),
        ("22", None),
        ("3", None),
    ]
    assert tuples(result_df, "record_id", "reaction_count") == expected_counts
    comment_issue_pairs = tuples(
        warehouse.gold("fact_comments").read(), "comment_id", "issue_id"
    )
    assert comment_issue_pairs == [("20", "1"), ("21", "2"), ("22", None)]
    assert [
        merges.quarantine_table(warehouse, entity).read().count()
        for entity in (ISSUES, COMMENTS)
    ] == [2, 1]
    assert parsed_entities.count("issues") == 3


def test_comments_join_to_issues_previously_merged_only_into_fact_issues(
    spark, warehouse
):
    bronze = make_bronze(
        spark,
        issues=loaded(1, issue(1)) + loaded(2, issue(2)),
        comments=loaded(2, comment(20, 1)),
    )
    merges.merge_issues(warehouse, bronze.loaded_before(day(2)))
    merges.merge_comments(warehouse, bronze, merges.parse_new_issues(warehouse, bronze))
    assert tuples(warehouse.gold("fact_comments").read(), "issue_id") == [("1",)]


def test_repair_finds_remaining_orphans_without_window_over_fact_table(
    spark, warehouse, written_plans
):
    # Synthetic data with intentional null IDs, null URLs, null payloads, timestamp ties and duplicates.
    comments = [
        *loaded(
            1,
            comment(20, 9),
            comment(21, 1),
            comment(22, 9),
            comment(23, 9, issue_url=None, body=None),
            None,
        ),
        *loaded(
            2,
            comment(20, 1),
            comment(21, 2),
            comment(21, 2),
            comment(22, 9),
            comment(24, 9),
            comment(None, 2),
        ),
        *loaded(3, comment(24, 1), comment(25, 9)),
        *loaded(4, comment(25, 1), comment(25, 2)),
    ]
    bronze = make_bronze(
        spark,
        issues=loaded(1, issue(1)) + loaded(4, issue(2), issue(3, url=None)),
        comments=comments,
    )
    for run_day in (2, 3, 4):
        merges.merge_comments(warehouse, bronze.loaded_before(day(run_day)))
    issues_df = merges.issue_urls(warehouse, bronze)
    written_plans()
    assert tuples(merges.repair_orphans(warehouse, bronze, issues_df)) == [
        ("21", "u/2", "2", True),
        ("22", "u/9", None, False),
        ("23", None, None, False),
        ("25", "u/2", "2", True),
    ]
    comment_issue_pairs = tuples(
        warehouse.gold("fact_comments").read(), "comment_id", "issue_id"
    )
    assert comment_issue_pairs == [
        ("20", "1"),
        ("21", "2"),
        ("22", None),
        ("23", None),
        ("24", "1"),
        ("25", "2"),
    ]
    orphan_query_plan = written_plans().split("== Physical Plan ==")[1]
    assert "Window" not in orphan_query_plan
    assert orphan_query_plan.count("FileScan") == 2
