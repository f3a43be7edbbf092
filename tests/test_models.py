"""Tests for the star schema models, using a small issue tracker dataset with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from issuemill.models import dimensions, precedence, silver
from issuemill.models.entities import ISSUES
from issuemill.plans.build import build
from issuemill.quality import checks
from issuemill.quality.checks import Key
from issuemill.quality.star_schema import ChecksFailedError, QualityReport
from issuemill.sources.warehouse import Warehouse
from tests.builders import (
    make_bronze,
    comment,
    make_dataframe,
    issue,
    label,
    loaded,
    user,
)
from tests.comparison import assert_matches_statement, tuples


@pytest.fixture(scope="module")
def built(spark) -> tuple[Warehouse, QualityReport]:
    """Build a warehouse covering a leap day, an inactive day, an orphan comment, a null user and an unknown label."""
    issues = [
        issue(1, labels=[{"id": 100}, {"id": 101}], closed_at="2024-03-01T22:00:00Z"),
        issue(2, created_at="2024-02-27T23:59:59Z", updated_at="2024-03-02T08:00:00Z"),
        issue(
            3,
            labels=[{"id": 100}, {"id": 9}],
            created_at="2024-02-29T00:00:00Z",
            closed_at="2024-02-29T00:00:27Z",
        ),
    ]
    comments = [
        comment(20, 1),
        comment(21, 1, created_at="2024-02-28T11:30:00Z"),
        comment(22, 1, user=user(12, type="Bot"), created_at="2024-02-29T17:30:00Z"),
        comment(23, 3, user=None, created_at="2024-02-29T06:00:00Z"),
        comment(24, 4),
    ]
    labels = [label(100, "bug"), label(101, "Urgent")]
    bronze = make_bronze(
        spark,
        issues=loaded(1, *issues),
        comments=loaded(1, *comments),
        labels=loaded(1, *labels),
    )
    warehouse = Warehouse(spark)
    return warehouse, build(warehouse, bronze)


def test_daily_backlog(built):
    warehouse, _ = built
    assert tuples(warehouse.gold("mart_backlog_daily").read().drop("full_date")) == [
        (20240227, 2, 0, 2, 2, 0, 2),
        (20240228, 0, 0, 0, 2, 0, 2),
        (20240229, 1, 1, 0, 3, 1, 2),
        (20240301, 0, 1, -1, 3, 2, 1),
        (20240302, 0, 0, 0, 3, 2, 1),
    ]


def test_issue_lifecycle(built):
    warehouse, _ = built
    counts = ("comment_count", "unique_commenters", "label_count")
    durations = (
        "hours_to_first_comment",
        "discussion_duration_days",
        "resolution_days",
    )
    assert tuples(
        warehouse.gold("mart_issue_lifecycle").read(),
        "issue_id",
        *counts,
        "labels",
        *durations
    ) == [
        ("1", 3, 2, 2, "Urgent, bug", 1.5, 2.25, 3.5),
        ("2", 0, 0, 0, None, None, None, None),
        ("3", 1, 0, 1, "bug", 6.0, 0.0, 0.000313),
    ]


def test_null_user_and_unknown_label_fail_three_quality_checks(built):
    _, report = built
    assert report.results.count() == 35
    assert report.failed == (
        "dim_issues_labels.label_id relationships: 1",
        "dim_users.user_id not_null: 1",
        "silver_users.user_id not_null: 1",
    )
    with pytest.raises(ChecksFailedError, match="label_id"):
        report.raise_if_failed()


def test_failure_counts_per_check_type(spark):
    models = {
        "parent": make_dataframe(
            spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "id int"
        ),
        "child": make_dataframe(
            spark, [(1,), (3,), (3,), (4,), (None,)], "parent_id int"
        ),
    }
    key = Key("parent", "id")
    check_defs = [
        checks.unique(key),
        checks.not_null(key),
        checks.relationship(Key("child", "parent_id"), key),
    ]
    assert tuples(
        checks.summarize_checks(models, check_defs), "check_type", "failures"
    ) == [
        ("not_null", 2),
        ("relationships", 3),
        ("unique", 1),
    ]


def test_dim_dates_uses_iso_weeks(spark, empty_dir):
    dates_df = dimensions.build_dim_dates(spark)
    assert_matches_statement(dates_df, "dim_dates", empty_dir)
    columns = (
        "year",
        "week_of_year",
        "day_of_week",
        "day_name",
        "is_weekend",
        "quarter_end_date",
    )
    assert tuples(dates_df.filter("date_key = 20210103"), *columns) == [
        (2021, 53, 7, "Sun", True, date(2021, 3, 31))
    ]


def test_deduplication_keeps_latest_load_then_latest_update(spark):
    rows = loaded(
        1, issue(1, title="newest edit", updated_at="2024-09-01T00:00:00Z")
    ) + loaded(
        2,
        issue(1, title="wins", updated_at="2024-03-01T01:00:00Z"),
        issue(1, title="only looks later", updated_at="2024-03-01T09:00:00+09:00"),
        issue(1, title="zero time", updated_at=None),
        issue(None),
    )
    assert tuples(silver.current(make_bronze(spark, issues=rows), ISSUES, "title")) == [
        ("1", "wins")
    ]


def test_invalid_cast_returns_null_or_raises_in_strict_mode(spark):
    bronze = make_bronze(
        spark,
        issues=loaded(1, issue(2**53 + 1, number="x", user="ghost", title="NULL")),
    )
    columns = ("issue_id", "issue_number", "user_id", "title")
    assert tuples(silver.records(bronze, ISSUES), *columns) == [
        ("9007199254740993", None, None, "NULL")
    ]
    with pytest.raises(
        SparkRuntimeException, match="Cannot read x as issues.number in raw/"
    ):
        silver.records(bronze, ISSUES, strict=True).collect()


@pytest.mark.parametrize("most_broadcast_ties", [0, 100])
@pytest.mark.parametrize("files", ["aaa", "abc"])
def test_tie_break_selects_max_payload_even_when_columns_are_similar(
    spark, monkeypatch, files, most_broadcast_ties
):
    monkeypatch.setattr(precedence, "MOST_BROADCAST_TIES", most_broadcast_ties)
    tie_groups = [
        [{"title": "z"}, {"title": "m"}, {"title": "a"}],
        [{"title": "x"}, {"body": "x"}, {"title": "x"}],
        [{"labels": []}, {"labels": [{}]}, {}],
    ]
    rows = [
        row
        for record_id, versions in enumerate(tie_groups)
        for rank, fields, file in zip((1, 3, 2), versions, files)
        for row in loaded(1, {"rank": rank, "id": record_id} | fields, file=file)
    ]
    current_df = silver.current(
        make_bronze(spark, issues=rows),
        ISSUES,
        "title",
        "body",
        "label_ids",
        "source_file",
    )
    expected = [
        ("0", "m", None, None),
        ("1", None, "x", None),
        ("2", None, None, [None]),
    ]
    assert tuples(current_df) == [(*row, files[1]) for row in expected]


def test_malformed_payloads_and_object_ids_parse_as_null(spark):
    # Synthetic payloads, deliberately malformed.
    payloads = [
        '{"id":2,"title":"a"} junk',
        '{"id":2}}',
        '{"id":2}{"id":3}',
        '[{"id":2}]',
    ]
    parsed_df = silver.records(
        make_bronze(spark, issues=loaded(1, *payloads, {"id": {"a": 1}, "title": "b"})),
        ISSUES,
    )
    assert tuples(parsed_df, "issue_id", "title") == [(None, None)] * 4 + [(None, "b")]
