"""Tests that late-arriving loads are processed incrementally and give the same result as a fresh build."""

import pytest

from issuemill.models import silver
from issuemill.models.added_columns import add_column
from issuemill.models.entities import ENTITIES, ISSUES
from issuemill.plans import merges
from issuemill.plans.backfill import backfill
from issuemill.plans.build import GOLD_TABLES, build
from issuemill.quality import checks
from issuemill.quality.checks import Key
from issuemill.sources.warehouse import Warehouse
from tests.builders import (
    make_bronze,
    comment,
    day,
    make_dataframe,
    issue,
    label,
    loaded,
)
from tests.comparison import assert_frames_equal, tuples


def test_backfill_parses_only_late_load_and_matches_fresh_build(
    spark, warehouse, monkeypatch
):
    # Synthetic data with intentional null IDs, null payloads, timestamp ties and duplicates.
    on_time_bronze = make_bronze(
        spark,
        issues=loaded(1, issue(1, labels=[{"id": 7}]), issue(4), None)
        + loaded(5, issue(2), issue(None), issue(None)),
        comments=loaded(1, comment(20, 1)) + loaded(5, comment(21, 3), comment(22, 2)),
        labels=loaded(1, label(7, "bug")) + loaded(5, label(8, None)),
    )
    tied_issues = [issue(3, title=title) for title in ("a", None, "a")]
    late_bronze = make_bronze(
        spark,
        issues=loaded(
            3, issue(1), issue(2, url="old/2", labels=[{"id": 8}]), *tied_issues, None
        ),
        comments=loaded(
            3, comment(22, 1), comment(23, 9), comment(23, 9), comment(None, 1)
        ),
        labels=loaded(3, label(8, "outdated")),
    )
    warehouse.bronze.copy_from(on_time_bronze, "test.1")
    build(warehouse, warehouse.bronze)
    warehouse.bronze.copy_from(late_bronze, "test.2")
    parsed_loads = set()
    original_extracted = silver.extracted

    def spy_extracted(bronze, entity, *columns):
        parsed_loads.update(tuples(bronze.table(entity.name), "ingestion_timestamp"))
        return original_extracted(bronze, entity, *columns)

    with monkeypatch.context() as patch:
        patch.setattr(silver, "extracted", spy_extracted)
        # Stub out the silver views, which are defined but never read.
        patch.setattr(silver, "views", lambda *_: {})
        changes_df, report = backfill(warehouse, warehouse.bronze)
    assert tuples(changes_df) == [
        ("dim_issues_labels", "1", "deleted"),
        ("dim_users", None, "updated"),
        ("fact_comments", "21", "updated"),
        ("fact_comments", "23", "inserted"),
        ("fact_issues", "1", "updated"),
        ("fact_issues", "3", "inserted"),
        ("mart_backlog_daily", "20240227", "updated"),
        ("mart_issue_lifecycle", "1", "updated"),
        ("mart_issue_lifecycle", "3", "inserted"),
    ]
    fresh_warehouse = Warehouse(spark)
    assert build(fresh_warehouse, warehouse.bronze).failed == report.failed
    for name in GOLD_TABLES:
        assert_frames_equal(
            warehouse.gold(name).read(), fresh_warehouse.gold(name).read()
        )
    for entity in ENTITIES:
        assert_frames_equal(
            *(
                merges.quarantine_table(wh, entity).read()
                for wh in (warehouse, fresh_warehouse)
            )
        )
    assert parsed_loads == {(day(3),)}


@pytest.mark.parametrize("meanwhile", ["outdated merge", "added column"])
def test_later_loads_are_reparsed_when_stored_rows_cannot_be_reused(
    spark, warehouse, meanwhile
):
    latest_rows = loaded(5, issue(1, title="newest", likes=2))
    fact_table = warehouse.gold("fact_issues")
    build(warehouse, make_bronze(spark, issues=latest_rows))
    if meanwhile == "added column":
        add_column(warehouse, ISSUES, "likes", "likes", "bigint")
    else:
        fact_table.merge(
            make_dataframe(
                spark,
                [("1", day(3))],
                "issue_id string, ingestion_timestamp timestamp_ntz",
            ),
            ["issue_id"],
        )
    build(
        warehouse,
        make_bronze(
            spark, issues=latest_rows + loaded(3, issue(1, title="late", likes=1))
        ),
    )
    assert tuples(fact_table.read(), "title") == [("newest",)]
    if meanwhile == "added column":
        assert tuples(fact_table.read(), "likes") == [(2,)]


def test_quality_checks_scan_shared_table_once(spark, warehouse, capsys):
    stored_df = warehouse.gold("records").replace(
        make_dataframe(spark, [(1,), (1,), (None,)], "id int")
    )
    models = {
        "gold": stored_df,
        "silver": (stored_df, make_dataframe(spark, [(None,)], "id int")),
    }
    keys = [Key(model, "id") for model in models]
    report_df = checks.summarize_checks(
        models,
        [
            check(key, keys[0])
            for key in keys
            for check in (checks.unique, checks.not_null)
        ],
    )
    report_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert tuples(report_df, "model", "check_type", "failures") == [
        ("gold", "not_null", 1),
        ("gold", "unique", 1),
        ("silver", "not_null", 2),
        ("silver", "unique", 1),
    ]
