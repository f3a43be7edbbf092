import json
from functools import partial
from itertools import count

import pytest

from issuemill.enrichment import job
from issuemill.enrichment.classifiers import (
    SYSTEM_PROMPT,
    KeywordClassifier,
    ReplayClassifier,
    RemoteModel,
    create_hosted_classifier,
)
from issuemill.enrichment.queries import enrich_with_hosted_model
from issuemill.sources.dataset import SCHEMAS
from issuemill.sources.http import HttpClient, Response, ServiceError
from issuemill.sources.tables import Table
from tests.builders import make_dataframe, issue, loaded, verdict, write_dataset
from tests.comparison import tuples
from tests.stops import SimulatedFailure

ISSUES_SCHEMA = "issue_id string, title string, body string"


def test_incremental_run_does_not_broadcast_replies_or_log(
    spark, warehouse, written_plans
):
    issues_df = make_dataframe(
        spark, [("1", "First", None), ("2", "Second", None)], ISSUES_SCHEMA
    )
    # Synthetic replies: each attempt has a reply for only one issue.
    replies_df = make_dataframe(
        spark,
        [(i, str(i), i, "grader", None, verdict()) for i in (1, 2)],
        SCHEMAS["model_replies"],
    )
    attempted_counts = [
        job.enrich(
            warehouse, issues_df, ReplayClassifier(replies_df, attempt)
        ).rows.count()
        for attempt in (1, 2)
    ]
    plans = written_plans()
    assert "LeftAnti" in plans
    assert "Broadcast" not in plans
    assert attempted_counts == [2, 1]
    assert tuples(warehouse.enrichment_log.read(), "issue_id", "title") == [
        ("1", "First"),
        ("2", "Second"),
    ]


def test_hosted_model_receives_full_text_and_errors_are_isolated_per_issue(
    spark, warehouse
):
    valid_reply = json.loads(verdict())

    def send(request, timeout_seconds):
        """Mock a chat service that echoes the user prompt in the evidence field."""
        payload = json.loads(request.data)
        system_prompt, user_prompt = (
            message["content"] for message in payload["messages"]
        )
        assert (payload["model"], payload["temperature"], system_prompt) == (
            "grader",
            0,
            SYSTEM_PROMPT,
        )
        if "refused" in user_prompt:
            return Response(400, "too long")
        reply = (
            "Sorry"
            if "chatty" in user_prompt
            else json.dumps(valid_reply | {"evidence": user_prompt})
        )
        return Response(200, json.dumps({"choices": [{"message": {"content": reply}}]}))

    long_body = "é\n" * 40_000
    rows = [
        ("1", "100% {x}", long_body),
        ("2", None, None),
        ("3", "refused", ""),
        ("4", "chatty", ""),
    ]
    classifier = create_hosted_classifier(
        "https://models.example", "grader", HttpClient(send=send), tasks=2
    )
    job.enrich(warehouse, make_dataframe(spark, rows, ISSUES_SCHEMA), classifier)
    assert tuples(
        warehouse.enrichment_log.read(), "issue_id", "model_name", "evidence"
    ) == [
        (
            "1",
            "grader",
            f"\n    Title:\n    100% {{x}}\n\n    Body:\n    {long_body}\n\n    ",
        ),
        ("2", "grader", "\n    Title:\n    \n\n    Body:\n    \n\n    "),
    ]
    assert tuples(
        warehouse.enrichment_failures.read(), "issue_id", "outcome", "error"
    ) == [
        ("3", "no_reply", "ConnectionError('Status 400: too long')"),
        ("4", "bad_json", None),
    ]


def test_each_run_calls_model_once_per_pending_issue_and_skips_logged_issues(
    spark, warehouse, tmp_path
):
    call_log = tmp_path / "calls.txt"
    valid_reply = verdict()

    def complete(request: str) -> str:
        with call_log.open("a") as log_file:
            log_file.write(request)
        return valid_reply if "easy" in request else "{}"

    issues_df = make_dataframe(
        spark, [("1", "easy", ""), ("2", "hard", "")], ISSUES_SCHEMA
    )
    for _ in range(2):
        assert (
            job.enrich(
                warehouse, issues_df, RemoteModel("counted", complete, tasks=1)
            ).failures.count()
            == 1
        )
    assert (call_log.read_text().count("easy"), call_log.read_text().count("hard")) == (
        1,
        2,
    )
    assert tuples(job.publish(warehouse), "issue_id") == [("1",)]


def test_batches_are_ordered_by_id_and_empty_batch_writes_nothing(
    spark, warehouse, tmp_path
):
    issues_df = make_dataframe(
        spark,
        [(issue_id, "Outage", None) for issue_id in ("9", "10", "11")],
        ISSUES_SCHEMA,
    )
    batches = [
        tuples(
            job.enrich(warehouse, issues_df, KeywordClassifier(), 2).verdicts,
            "issue_id",
        )
        for _ in range(3)
    ]
    assert batches == [[("10",), ("11",)], [("9",)], []]
    assert len(list(tmp_path.glob("warehouse/ai/*/commit=*"))) == 2


def test_repeatedly_failing_issues_do_not_starve_others(spark, warehouse):
    issues_df = make_dataframe(spark, [("1", "", ""), ("2", "", "")], ISSUES_SCHEMA)
    no_reply_classifier = ReplayClassifier(
        make_dataframe(spark, [], SCHEMAS["model_replies"])
    )
    attempted_ids = [
        tuples(
            job.enrich(warehouse, issues_df, no_reply_classifier, 1).failures,
            "issue_id",
        )
        for _ in range(3)
    ]
    assert attempted_ids == [[("1",)], [("2",)], [("1",)]]


def test_resumed_run_repeats_at_most_one_chunk_of_calls(
    spark, warehouse, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls.txt"
    response_body = json.dumps({"choices": [{"message": {"content": verdict()}}]})

    def send(request, timeout_seconds):
        with call_log.open("a") as log_file:
            log_file.write(".")
        return Response(200, response_body)

    data_dir = write_dataset(
        tmp_path / "data", bronze_issues=loaded(1, *map(issue, range(60)))
    )
    service_options = {
        "model_url": "https://models.example",
        "model_name": "grader",
        "send": send,
    }
    run = partial(
        enrich_with_hosted_model,
        spark,
        data_dir,
        warehouse.path,
        tasks=1,
        chunk_size=20,
        **service_options,
    )
    original_append = Table.append
    append_counter = count()

    def append_or_fail_on_second_chunk(*args):
        if next(append_counter) == 2:
            raise SimulatedFailure
        original_append(*args)

    monkeypatch.setattr(Table, "append", append_or_fail_on_second_chunk)
    with pytest.raises(SimulatedFailure):
        run()
    logged_count = warehouse.enrichment_log.read().count()
    call_count = len(call_log.read_text())
    assert 10 < logged_count < call_count < logged_count + 30
    assert run().count() == 60 - logged_count == len(call_log.read_text()) - call_count
    assert tuples(warehouse.enrichment_log.read(), "issue_id") == sorted(
        (str(issue_id),) for issue_id in range(60)
    )


@pytest.mark.parametrize(
    "token_variable, complaint",
    [("ISSUEMILL_UNSET_TOKEN", "is not set"), (None, "Status 401")],
)
def test_missing_or_rejected_token_fails_run(
    spark, warehouse, token_variable, complaint
):
    client = HttpClient(
        token_variable,
        send=lambda request, timeout_seconds: Response(401, "who are you"),
    )
    classifier = create_hosted_classifier(
        "https://models.example", "grader", client, tasks=1
    )
    with pytest.raises(ServiceError, match=complaint):
        job.enrich(
            warehouse, make_dataframe(spark, [("1", "", "")], ISSUES_SCHEMA), classifier
        )
    assert not warehouse.tables()
