"""Tests for report, audit and history queries, using a small synthetic dataset with hand-computed expected results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from issuemill.catalog import QUERIES
from tests.builders import (
    comment,
    day,
    issue,
    label,
    loaded,
    user,
    verdict,
    write_dataset,
)
from tests.comparison import tuples

A, B = "raw/any/a/f.json", "raw/any/b/f.json"
FIRST, SECOND, THIRD = day(1), day(2), day(3)
FEB, MARCH = date(2024, 2, 1), date(2024, 3, 1)
TUE, WED, THU, FRI, SAT = (
    date(2024, *parts) for parts in ((2, 27), (2, 28), (2, 29), (3, 1), (3, 2))
)


def format_timestamp(event_date: date, time: str = "10:00") -> str:
    return f"{event_date}T{time}:00Z"


def build_example_tables() -> dict[str, list[tuple]]:
    """Build input tables with issues 1-3 (repository a) created Tuesday at 10:00 and issue 4 (repository b) on Friday.

    Load 2 changes the URL of issue 4. Load 3 closes issues 1 and 2, moves a label between them, and omits issue 3.
    """
    bug_only = [{"id": 100}]
    both_labels = [{"id": 100}, {"id": 101}]
    issue_1 = issue(1, milestone={"id": 7}, comments=3)
    issue_2 = issue(2, milestone={"id": 7}, comments=2, user=user(11))
    issue_4 = issue(
        4,
        user=user(12),
        created_at=format_timestamp(FRI),
        updated_at=format_timestamp(FRI),
    )
    closed_1 = issue_1 | {
        "labels": both_labels,
        "state": "closed",
        "closed_at": format_timestamp(THU),
        "updated_at": format_timestamp(THU),
    }
    closed_2 = issue_2 | {
        "labels": bug_only,
        "state": "closed",
        "closed_at": format_timestamp(SAT),
        "updated_at": format_timestamp(SAT),
    }
    issue_3 = issue(3, labels=[{"id": 999}], locked="maybe")
    enriched = [
        ("1", "Issue 1", "high"),
        ("3", "Old", "low"),
        ("4", "Issue 4", "critical"),
        ("5", "Gone", "high"),
    ]
    return {
        "bronze_issues": [
            *loaded(
                1,
                issue_1 | {"labels": bug_only},
                issue_2 | {"labels": both_labels},
                issue_3,
                None,
                file=A,
            ),
            *loaded(1, issue_4 | {"url": "old/4"}, file=B),
            *loaded(2, *[issue_4 | {"user": user(12, login="renamed")}] * 2, file=B),
            *loaded(3, closed_1, closed_2, file=A),
        ],
        "bronze_comments": loaded(
            1,
            comment(20, 1, user=user(10), created_at=format_timestamp(TUE, "10:30")),
            comment(
                21,
                1,
                user=user(13, type="Bot"),
                created_at=format_timestamp(TUE, "11:00"),
            ),
            comment(22, 1, created_at=format_timestamp(TUE, "13:00"), body="See #8"),
            comment(
                23,
                2,
                user=user(10),
                created_at=format_timestamp(FRI),
                body="Duplicate of #1",
            ),
            comment(24, 4, created_at=format_timestamp(SAT), body="duplicate OF #2"),
            comment(25, 4, created_at=format_timestamp(SAT), issue_url="old/4"),
            comment(26, 9, created_at=format_timestamp(SAT), user=None),
            file=A,
        ),
        "bronze_labels": loaded(1, label(100, " Bug"), label(101, "docs"), file=A),
        "bronze_milestones": loaded(
            1,
            {"id": 7, "title": "v1", "due_on": format_timestamp(FRI, "00:00")},
            file=A,
        ),
        "issues_enrich": [
            (issue_id, title, "Something is off", severity, 0.5, "", "", "m", FIRST)
            for issue_id, title, severity in enriched
        ],
        "model_replies": [
            (1, "1", 1, "m", FIRST, verdict("high")),
            (2, "3", 1, "m", FIRST, verdict("medium")),
        ],
    }


class Case(NamedTuple):
    rows: list[tuple]
    without: str = ""
    options: dict = {}
    where: str = "true"


CASES = {
    "silver_users": Case(
        [
            (None, None, FIRST),
            ("10", "user10", THIRD),
            ("11", "user11", THIRD),
            ("12", "renamed", SECOND),
        ]
        + [("13", "user13", FIRST)],
        without="type site_admin source_file",
    ),
    "issue_state_history": Case(
        [
            ("1", FIRST, THIRD, "open"),
            ("1", THIRD, None, "closed"),
            ("2", FIRST, THIRD, "open"),
        ]
        + [
            ("2", THIRD, None, "closed"),
            ("3", FIRST, None, "open"),
            ("4", FIRST, None, "open"),
        ],
        without="title milestone_id locked",
    ),
    "user_name_history": Case(
        [
            ("11", FIRST, None, "user11"),
            ("12", FIRST, SECOND, "user12"),
            ("12", SECOND, None, "renamed"),
        ],
        without="type site_admin",
        where="user_id in ('11', '12')",
    ),
    "issue_label_changes": Case(
        [("1", THIRD, "101", "added"), ("2", THIRD, "101", "removed")]
    ),
    "load_change_summary": Case(
        [
            ("comments", FIRST, 7, 0, 7, 0, 0, 0, 7),
            ("issues", FIRST, 5, 1, 4, 0, 0, 0, 4),
            ("issues", SECOND, 2, 0, 0, 0, 1, 0, 4),
            ("issues", THIRD, 2, 0, 0, 2, 0, 0, 4),
        ]
    ),
    "source_freshness": Case(
        [("issues", A, 2, THIRD, 2, 4, False), ("issues", B, 2, SECOND, 2, 1, True)]
        + [("labels", A, 1, FIRST, 2, None, True)],
        options={"as_of": day(4), "max_age_days": 1},
        where="entity in ('issues', 'labels')",
    ),
    "vanished_records": Case([("issues", "3", A, FIRST, THIRD, 1)]),
    "backlog_restatement": Case(
        [
            (TUE, 3, 3, 0, 0, 0),
            (WED, 3, 3, 0, 0, 0),
            (THU, 3, 2, 0, 1, -1),
            (FRI, 4, 3, 0, 0, -1),
        ],
        options={"published_at": SECOND},
    ),
    "check_unique_keys": Case(
        [("1", 2, 2, 1), ("2", 2, 2, 1), ("4", 3, 2, 2)], without="model"
    ),
    "check_null_keys": Case(
        [("comments", "user.id", A, FIRST, 1, 7)]
        + [("issues", "id", A, FIRST, 1, 4), ("issues", "user.id", A, FIRST, 1, 4)]
    ),
    "check_relationships": Case([("dim_issues_labels", "label_id", "999", 1)]),
    "silver_cast_failures": Case([("issues", "3", "locked", "maybe", A, FIRST)]),
    "payload_field_drift": Case(
        [(FIRST, "boolean", 3, 0.75, True), (FIRST, "string", 1, 0.25, True)]
        + [(SECOND, "boolean", 2, 1.0, False), (THIRD, "boolean", 2, 1.0, False)],
        without="entity field_name",
        where="field_name = 'locked'",
    ),
    "comment_count_reconciliation": Case([("2", "a", 2, 1, 1), ("4", "b", 0, 1, -1)]),
    "orphan_comment_causes": Case(
        [("old/4", "url_changed", "4", 1), ("u/9", "issue_not_loaded", None, 1)]
    ),
    "backlog_by_repository": Case(
        [
            ("a", TUE, 3, 0, 3),
            ("a", WED, 0, 0, 3),
            ("a", THU, 0, 1, 2),
            ("a", FRI, 0, 0, 2),
            ("a", SAT, 0, 1, 1),
        ]
        + [("b", FRI, 1, 0, 1)]
    ),
    "backlog_by_label": Case(
        [("bug", FEB, 2, 1, 1), ("bug", MARCH, 0, 1, 0), ("docs", FEB, 1, 1, 0)]
    ),
    "open_issue_aging": Case(
        [("a", "7-29", 1, 1), ("b", "0-6", 1, 0)],
        "oldest_created_at",
        {"as_of": datetime(2024, 3, 6)},
    ),
    "stale_issues": Case(
        [("3", "a", "maintainers", 489), ("4", "b", "author", 485)],
        without="last_activity_at",
    ),
    "triage_queue": Case(
        [("a", 1, "3", "low", "Issue 3"), ("b", 1, "4", "critical", "Issue 4")],
        "created_at",
    ),
    "issue_spikes": Case([("a", TUE, 3, 0.0, 0.0)]),
    "activity_calendar_rollup": Case(
        [
            ("month", 2024, 1, 2, 3, 1, 3, 0, 3),
            ("month", 2024, 1, 3, 1, 1, 4, 4, 3),
            ("quarter", 2024, 1, None, 4, 2, 7, 4, 4),
            ("total", None, None, None, 4, 2, 7, 4, 4),
            ("year", 2024, None, None, 4, 2, 7, 4, 4),
        ]
    ),
    "milestone_progress": Case([("7", "v1", 2, 2, 1, 1.0, True)], without="due_on"),
    "milestone_burndown": Case(
        [
            (TUE, 2, 0, 2, 3),
            (WED, 0, 0, 2, 2),
            (THU, 0, 1, 1, 1),
            (FRI, 0, 0, 1, 0),
            (SAT, 0, 1, 0, -1),
        ],
        "milestone_id",
    ),
    "label_cooccurrence": Case([("bug", "docs", 1, 2, 1, 2.0)]),
    "first_response_times": Case(
        [
            ("1", "22", "11", 10_800),
            ("2", "23", "10", 259_200),
            ("3", None, None, None),
            ("4", "24", "11", 86_400),
        ],
        without="responded_at",
    ),
    "thread_reply_gaps": Case(
        [("old/4", 1, 0, None, None), ("u/1", 3, 2, 7200, 4500.0)],
        where="issue_url <= 'u/1'",
    ),
    "resolution_by_label": Case(
        [("bug", 2, 2, 3.0, 3.0, 3.8), ("docs", 1, 1, 2.0, 2.0, 2.0)]
    ),
    "resolution_by_severity": Case(
        [
            ("critical", 2024, 1, 0, 1.0, 24.0, None),
            ("high", 2024, 1, 1, 3.0, 0.5, 2.0),
            ("low", 2024, 1, 0, 0.0, None, None),
            ("unclassified", 2024, 1, 1, 1.0, 72.0, 4.0),
        ]
    ),
    "resolution_survival": Case(
        [
            (2, 4, 1, 0, 0.75),
            (4, 3, 1, 0, 0.5),
            (306, 2, 0, 1, 0.5),
            (308, 1, 0, 1, 0.5),
        ],
        without="kind",
    ),
    "contributor_activity": Case(
        [
            ("10", 2, 2, 2, 1),
            ("11", 1, 3, 3, 1),
            ("12", 1, 0, 0, 1),
            ("13", 0, 1, 1, 1),
        ],
        without="username type first_active_at last_active_at",
    ),
    "top_commenters": Case([("a", 1, "11", 3, 0.6, 0.6), ("a", 2, "10", 2, 0.4, 1.0)]),
    "repository_bus_factor": Case([("a", 2, 8, 1), ("b", 1, 1, 1)]),
    "contributor_retention": Case(
        [(FEB, 0, 2, 2, 1.0), (FEB, 1, 2, 2, 1.0), (MARCH, 0, 1, 1, 1.0)]
    ),
    "rolling_active_contributors": Case(
        [(TUE, 2, 2, 2), (WED, 0, 2, 2), (THU, 0, 2, 2), (FRI, 2, 3, 3), (SAT, 1, 3, 3)]
    ),
    "duplicate_chain_roots": Case([("u/2", "u/1", "u/1", 1), ("u/4", "u/2", "u/1", 2)]),
    "linked_issue_groups": Case(
        [("u/1", "u/1", 3), ("u/2", "u/1", 3), ("u/3", "u/3", 1), ("u/4", "u/1", 3)]
    ),
    "forecast_issue_inflow": Case(
        [("a", date(2024, 3, 4), 6.0, 0), ("b", date(2024, 3, 4), 2.0, 0)],
        options={
            "first_monday": date(2024, 2, 19),
            "fitted_weeks": 2,
            "forecast_weeks": 1,
        },
    ),
    "enrichment_outdated": Case([("3", True, False)], without="last_enriched_at"),
    "classifier_agreement": Case(
        [("m", "high", "high", 1, 1.0), ("m", "low", "medium", 1, 1.0)]
    ),
    "enrichment_audit_sample": Case(
        [("critical", "4", 1, 1.0), ("high", "1", 2, 2.0), ("low", "3", 1, 1.0)],
        "model_name",
        {"per_stratum": 1},
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected case. Queries run concurrently because planning dominates their runtime."""
    data_dir = write_dataset(
        tmp_path_factory.mktemp("tracker"), **build_example_tables()
    )

    def run_query(name: str) -> list[tuple]:
        _, drop_cols, options, where = CASES[name]
        return tuples(
            QUERIES[name](spark.newSession(), data_dir, **options)
            .filter(where)
            .drop(*drop_cols.split())
        )

    selected_cases = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    rows = results[name].result()
    rounded = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
    assert rounded == CASES[name].rows
