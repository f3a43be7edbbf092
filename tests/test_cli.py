import pytest

from issuemill import cli
from issuemill.cli import main
from issuemill.models.added_columns import with_added_columns
from issuemill.models.entities import COMMENTS
from tests.builders import comment, issue, label, write_landing_file
from tests.comparison import tuples
from tests.test_extraction import create_mock_transport


def test_end_to_end_recovery_and_reporting_after_failed_daily_run(
    spark, warehouse, tmp_path, capsys
):
    daily_args = ["daily", str(tmp_path), warehouse.path, "keywords"]
    write_landing_file(
        tmp_path, "raw/issues/a/f.json", issue(1, title="Outage", labels=[{"id": 100}])
    )
    write_landing_file(tmp_path, "raw/comments/b/f.json", comment(20, 2))
    assert main([*daily_args, "--run-at", "2025-01-01"]) == 1
    assert "mart_issue_lifecycle" in warehouse.tables()
    assert not warehouse.enrichment_log.exists()

    write_landing_file(tmp_path, "raw/labels/a/f.json", label(100, "bug"))
    write_landing_file(tmp_path, "raw/issues/b/f.json", issue(2))
    assert main(daily_args) == 0
    assert tuples(warehouse.gold("fact_comments").read(), "issue_id") == [("2",)]
    assert main(["build", warehouse.path, "--full-refresh"]) == 0
    assert tuples(warehouse.gold("fact_comments").read(), "issue_id") == [("2",)]

    statement = "select labels || '/' || severity from mart_issue_lifecycle join mart_issues_enriched using (issue_id)"
    assert main(["sql", warehouse.path, statement]) == 0
    assert "bug/critical" in capsys.readouterr().out

    output_path = str(tmp_path / "queue")
    assert (
        main(
            [
                "query",
                "triage_queue",
                warehouse.path,
                "--length",
                "1",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert tuples(spark.read.parquet(output_path), "repository", "severity") == [
        ("a", "critical"),
        ("b", "medium"),
    ]


def test_strict_load_fails_on_malformed_line(warehouse, tmp_path, caplog):
    write_landing_file(tmp_path, "raw/issues/a/f.json", issue(1), b"not json")
    assert main(["load", str(tmp_path), warehouse.path, "--strict"]) == 1
    assert "raw/issues/a/f.json" in caplog.text


def test_unknown_model_requires_model_url(warehouse):
    with pytest.raises(SystemExit, match="--model-url"):
        main(["enrich", warehouse.path, "grader"])


@pytest.mark.parametrize(
    "options, exit_code, line_count", [([], 0, 301), (["--max-pages", "3"], 1, 300)]
)
def test_extract_reads_all_pages_or_reports_truncation(
    spark, tmp_path, monkeypatch, options, exit_code, line_count
):
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda *_: create_mock_transport({"a/labels": [100, 100, 100, 1]}),
    )
    (tmp_path / "list.txt").write_text("a\n\n")
    extract_args = [
        "https://tracker.example",
        str(tmp_path / "list.txt"),
        str(tmp_path),
    ]
    assert main(["extract", *extract_args, *options]) == exit_code
    assert (
        len((tmp_path / "raw/labels/a/labels_raw.json").read_bytes().splitlines())
        == line_count
    )


def test_widen_command_adds_column_to_fact_table(warehouse):
    assert (
        main(
            ["widen", warehouse.path, "fact_comments", "is_pinned", "pinned", "boolean"]
        )
        == 0
    )
    assert with_added_columns(warehouse, COMMENTS).added["is_pinned"].path == "pinned"
