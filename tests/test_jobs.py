"""Tests for multi-step jobs: stored output, failure recovery and idempotency."""

import pytest

from issuemill.enrichment.classifiers import KeywordClassifier
from issuemill.models import silver
from issuemill.models.added_columns import add_column
from issuemill.models.entities import COMMENTS, ISSUES
from issuemill.models.queries import fact_issues_full_refresh
from issuemill.plans import merges, queries
from issuemill.plans.backfill import backfill
from issuemill.plans.build import GOLD_TABLES, build
from issuemill.plans.daily import run_daily
from issuemill.quality.star_schema import key_columns
from issuemill.sources.warehouse import Warehouse
from tests.builders import (
    make_bronze,
    comment,
    day,
    issue,
    label,
    write_landing_file,
    loaded,
    user,
)
from tests.comparison import assert_matches_statement, assert_frames_equal, tuples
from tests.stops import SimulatedFailure, stopped_after_a_commit


def test_daily_job_matches_fresh_build_after_failure_at_each_stage(
    spark, warehouse, tmp_path
):
    def run(run_day: int, fail_after: str | None = None):
        def after_stage(stage: str) -> None:
            if stage == fail_after:
                raise SimulatedFailure

        return run_daily(
            spark,
            str(tmp_path),
            warehouse.path,
            day(run_day),
            KeywordClassifier(),
            after_stage=after_stage,
        )

    write_landing_file(
        tmp_path, "raw/labels/a/f.json", label(100, "bug"), label(101, "docs")
    )
    write_landing_file(
        tmp_path,
        "raw/issues/a/f.json",
        issue(1, labels=[{"id": 100}], closed_at="2024-03-01T00:00:00Z"),
    )
    write_landing_file(
        tmp_path, "raw/issues/b/f.json", issue(2, labels=[{"id": 101}], user=user(12))
    )
    write_landing_file(tmp_path, "raw/comments/a/f.json", comment(20, 1))
    assert run(1).passed

    renamed_user = user(10, login="renamed")
    write_landing_file(
        tmp_path,
        "raw/issues/a/f.json",
        issue(1, title="Crash", user=renamed_user),
        issue(3, title="Typo", user=renamed_user),
    )
    write_landing_file(
        tmp_path,
        "raw/comments/a/f.json",
        comment(20, 1, body="Edited"),
        comment(21, 2),
        comment(22, 3),
    )
    for stage in ("load", "dimensions", "fact_issues", "fact_comments", "enrich"):
        with pytest.raises(SimulatedFailure):
            run(2, stage)
    assert run(2).passed

    fresh_warehouse = Warehouse(spark)
    build(fresh_warehouse, warehouse.bronze)
    for name in GOLD_TABLES:
        assert_frames_equal(
            warehouse.gold(name).read(), fresh_warehouse.gold(name).read()
        )
    assert warehouse.bronze.table("issues").count() == 4
    severities = tuples(warehouse.enriched_mart.read(), "issue_id", "severity")
    assert severities == [("1", "medium"), ("2", "medium"), ("3", "low")]


@pytest.mark.parametrize("writer", ["full refresh", "merge", "late load"])
def test_incremental_build_matches_fresh_build_regardless_of_last_fact_writer(
    spark, warehouse, writer
):
    issues = loaded(1, issue(1, labels=[{"id": 100}]))
    comments = loaded(1, comment(20, 1), comment(21, 3))
    initial_bronze = make_bronze(
        spark, issues=issues + loaded(5, issue(2, user=user(12))), comments=comments
    )
    warehouse.bronze.copy_from(initial_bronze, "test.1")
    build(warehouse, warehouse.bronze)

    updated_issue = issue(
        1, url="moved/1", labels=[{"id": 101}], user=user(10, login="renamed")
    )
    new_rows = loaded(
        3 if writer == "late load" else 7,
        updated_issue,
        issue(3, labels=[{"id": 100}], user=user(13)),
        None,
    )
    warehouse.bronze.copy_from(make_bronze(spark, issues=new_rows), "test.2")
    if writer == "full refresh":
        fact_issues_full_refresh(spark, warehouse.path, warehouse.path)
    elif writer == "merge":
        merges.merge_issues(warehouse, warehouse.bronze)

    assert (
        "silver_issues.issue_id not_null: 1"
        in build(warehouse, warehouse.bronze).failed
    )
    assert tuples(warehouse.gold("dim_issues_labels").read()) == [
        ("1", "101"),
        ("3", "100"),
    ]
    expected_usernames = [None, "renamed", "user11", "user12", "user13"]
    assert [
        name for (name,) in tuples(warehouse.gold("dim_users").read(), "username")
    ] == expected_usernames
    assert tuples(warehouse.gold("fact_issues").read(), "issue_url") == [
        ("moved/1",),
        ("u/2",),
        ("u/3",),
    ]
    assert tuples(warehouse.gold("fact_comments").read(), "comment_id", "issue_id") == [
        ("20", None),
        ("21", "3"),
    ]
    if writer == "late load":
        assert backfill(warehouse, warehouse.bronze).changes.count() == 0


def test_builds_checks_and_comment_merges_parse_each_new_row_once(
    spark, warehouse, monkeypatch
):
    parsed_counts = []
    original_extracted = silver.extracted

    def spy_extracted(bronze, entity, *columns):
        parsed_counts.append((entity.name, bronze.table(entity.name).count()))
        return original_extracted(bronze, entity, *columns)

    rows = loaded(1, issue(1), issue(2)) + loaded(2, issue(1))
    bronze = make_bronze(spark, issues=rows, comments=rows, labels=rows)
    entity_names = ("comments", "issues", "labels")
    build(warehouse, bronze.loaded_before(day(2)))
    merges.issue_urls(warehouse, bronze.loaded_before(day(2)))
    monkeypatch.setattr(silver, "extracted", spy_extracted)
    # Stub out the silver views, which are defined but never read.
    monkeypatch.setattr(silver, "views", lambda *_: {})
    for job, expected in (
        (
            lambda: merges.merge_comments(warehouse, bronze),
            [("comments", 1), ("issues", 1)],
        ),
        (
            lambda: build(warehouse, bronze),
            [*((name, 1) for name in entity_names), ("milestones", 0)],
        ),
        (
            lambda: key_columns(spark, bronze),
            [*((name, 3) for name in entity_names), ("milestones", 0)],
        ),
    ):
        parsed_counts.clear()
        job()
        assert sorted(parsed_counts) == expected


def test_added_column_is_populated_by_subsequent_daily_runs(spark, warehouse, tmp_path):
    def run(run_day: int, record_id: int) -> None:
        reactions = {"reactions": {"by_kind": {"+1": run_day}}}
        write_landing_file(
            tmp_path, "raw/issues/a/f.json", issue(record_id) | reactions
        )
        write_landing_file(
            tmp_path, "raw/comments/a/f.json", comment(record_id, 1) | reactions
        )
        run_daily(
            spark, str(tmp_path), warehouse.path, day(run_day), KeywordClassifier()
        )

    run(1, 1)
    for entity in (ISSUES, COMMENTS, ISSUES):
        add_column(warehouse, entity, "likes", "reactions.by_kind.+1", "bigint")
    for name, path in (
        ("likes", "other"),
        ("title", "other"),
        ("whole_user", "user"),
        ("Bad name", "other"),
    ):
        with pytest.raises(ValueError):
            add_column(warehouse, ISSUES, name, path, "bigint")
    for run_day in (2, 3):
        run(run_day, 2)
    for entity in (ISSUES, COMMENTS):
        assert tuples(
            merges.fact_table(warehouse, entity).read(), entity.key, "likes"
        ) == [("1", None), ("2", 3)]
    runs = tuples(
        warehouse.audit("runs").read(),
        "run_at",
        "rows_loaded",
        "classified",
        "published_rows",
    )
    assert runs == [(day(1), 2, 1, 1), (day(2), 2, 1, 2), (day(3), 2, 0, 2)]


def test_merge_reads_only_rows_above_high_water_mark_and_quarantines_null_ids_once(
    spark, warehouse
):
    initial_rows = loaded(1, issue(1), issue(2), issue(None))
    merges.merge_issues(warehouse, make_bronze(spark, issues=initial_rows))
    rows_at_high_water_mark = loaded(1, issue(9))
    bronze = make_bronze(
        spark,
        issues=initial_rows
        + rows_at_high_water_mark
        + loaded(2, issue(2, state="closed"), issue(3), None),
    )
    with stopped_after_a_commit():
        merges.merge_issues(warehouse, bronze)
    assert warehouse.gold("fact_issues").high_water_mark() == day(1)
    for _ in range(2):
        merges.merge_issues(warehouse, bronze)
    states = tuples(warehouse.gold("fact_issues").read(), "issue_id", "state")
    assert states == [("1", "open"), ("2", "closed"), ("3", "open")]
    assert tuples(
        merges.quarantine_table(warehouse, ISSUES).read(), "ingestion_timestamp"
    ) == [(day(1),), (day(2),)]


def test_repair_orphans_only_fills_missing_issue_ids(spark, warehouse):
    bronze = make_bronze(
        spark,
        issues=loaded(1, issue(1)) + loaded(2, issue(1, url="moved/1"), issue(2)),
        comments=loaded(1, comment(20, 1), comment(21, 2), comment(22, 3)),
    )
    fact_table = warehouse.gold("fact_comments")
    issues_df = silver.current(bronze, ISSUES, "issue_url")
    merges.merge_comments(warehouse, bronze.loaded_before(day(2)))
    before_df = fact_table.read()
    outcomes = [
        tuples(
            merges.repair_orphans(warehouse, bronze, issues_df),
            "comment_id",
            "repaired",
        )
        for _ in range(2)
    ]
    assert outcomes == [[("21", True), ("22", False)], [("22", False)]]
    assert tuples(fact_table.read(), "comment_id", "issue_id") == [
        ("20", "1"),
        ("21", "2"),
        ("22", None),
    ]
    assert_frames_equal(fact_table.read().drop("issue_id"), before_df.drop("issue_id"))
    assert fact_table.high_water_mark() == day(1)


def test_lifecycle_mart_incremental_refresh_matches_full_rebuild(
    spark, warehouse, messy_dir
):
    queries.lifecycle_incremental_refresh(spark, messy_dir, warehouse.path)
    assert_matches_statement(
        warehouse.gold("mart_issue_lifecycle").read(), "mart_issue_lifecycle", messy_dir
    )


def test_rejected_extracts_are_not_merged_into_fact_table(spark, warehouse):
    rows = [
        *loaded(1, issue(1, title="first")),
        *loaded(2, issue(1, title="earlier file"), file="a"),
        *loaded(2, issue(1, title="kept"), issue(2), file="b"),
        *loaded(3, issue(1), issue(3), issue(3)),
        *loaded(4, issue(1), issue(None)),
    ]
    merges.merge_valid_extracts(warehouse, make_bronze(spark, issues=rows))
    assert tuples(warehouse.gold("fact_issues").read(), "issue_id", "title") == [
        ("1", "kept"),
        ("2", "Issue 2"),
    ]
