"""Builds join record-level tables, which must never be broadcast or collected into a single process."""

from issuemill.plans.build import build
from issuemill.sources import tables
from tests.builders import make_bronze, comment, day, issue, label, loaded
from tests.comparison import tuples


def test_incremental_build_does_not_broadcast_record_tables(
    spark, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_BROADCAST_DELTA_BYTES", 0, raising=False)
    source = make_bronze(
        spark,
        issues=[
            *loaded(1, issue(1), issue(2)),
            *loaded(2, issue(2, labels=[{"id": 7}])),
        ],
        comments=[*loaded(1, comment(5, 1)), *loaded(2, comment(6, 1))],
        labels=loaded(1, label(7, "bug")),
    )
    warehouse.bronze.copy_from(source, "two.days")
    build(warehouse, warehouse.bronze.loaded_before(day(2)))
    build(warehouse, warehouse.bronze)
    joins = [
        line
        for line in written_plans().splitlines()
        if "Join" in line and ("_id#" in line or "_url#" in line)
    ]
    assert joins
    assert not [join for join in joins if "Broadcast" in join]
    lifecycle_df = warehouse.gold("mart_issue_lifecycle").read()
    assert tuples(lifecycle_df, "issue_id", "comment_count", "labels") == [
        ("1", 2, None),
        ("2", 0, "bug"),
    ]
