"""Tests for HTTP extraction. The network is mocked, so no socket is opened."""

import json
import time
from email import message_from_string
from io import BytesIO
from urllib.parse import parse_qs, urlsplit
from urllib.request import HTTPSHandler
from urllib.response import addinfourl

import pytest

from issuemill.sources import extract as extraction
from issuemill.sources.dataset import Dataset
from issuemill.sources.extract import (
    ExtractFailedError,
    extract,
    read_landed_records,
    raise_if_incomplete,
)
from issuemill.sources.http import NO_RESPONSE, HttpClient, Response
from issuemill.sources.landing import Landing
from issuemill.sources.transports import (
    ENDPOINTS,
    HttpTransport,
    RecordedTransport,
    endpoints_with_page_limit,
)
from tests.builders import make_dataframe, write_dataset
from tests.comparison import tuples


def create_mock_transport(page_sizes: dict[str, list[int | None]]) -> HttpTransport:
    """Create a mock API transport. ``page_sizes`` maps each path to its record count per page (None for HTTP 403)."""

    def send(request, timeout_seconds):
        url = urlsplit(request.full_url)
        query = {name: values[0] for name, values in parse_qs(url.query).items()}
        assert query["per_page"] == "100"
        assert (query.get("state") == "all") == url.path.endswith(
            ("issues", "milestones")
        )
        page = int(query["page"])
        size = page_sizes.get(url.path.lstrip("/"), [0])[page - 1]
        if size is None:
            return Response(403, '{"message": "slow down"}')
        return Response(
            200,
            json.dumps(
                [{"id": page * 1000 + i, "title": "café"} for i in range(size)],
                indent=1,
            ),
        )

    return HttpTransport(
        "https://tracker.example", HttpClient(send=send), concurrency=2, pause_seconds=0
    )


def create_repositories_df(spark, *repositories: str):
    return make_dataframe(
        spark, [(name,) for name in repositories], "repository string"
    )


def test_pagination_stops_at_partial_page_page_limit_or_http_error(spark):
    transport = create_mock_transport(
        {
            "a/labels": [100, 100, 100],
            "a/milestones": [100, 7, 100],
            "a/issues": [100, None, 100],
        }
    )
    assert tuples(
        transport.fetch(create_repositories_df(spark, "a"), ENDPOINTS),
        "endpoint",
        "page_no",
    ) == [
        (endpoint, page)
        for endpoint in ("issues", "labels", "milestones")
        for page in (1, 2)
    ]


def test_extract_does_not_broadcast_pages_or_repositories(
    spark, tmp_path, written_plans
):
    class PlanPrintingLanding(Landing):
        def write(self, lines, has_later_parts):
            lines.explain()
            super().write(lines, has_later_parts)

    pages = [
        (page_no, "a", 1, "issues", page_no, 200, json.dumps([{"id": page_no}] * size))
        for page_no, size in ((1, 100), (2, 3))
    ]
    api_pages_df = Dataset(
        spark, write_dataset(tmp_path / "data", api_pages=pages)
    ).table("api_pages")
    transport = RecordedTransport(api_pages_df, 1)
    landing = PlanPrintingLanding(spark, str(tmp_path / "landing"))
    extract(transport.repositories(), transport, landing)
    plans = written_plans()
    assert "Join" in plans
    assert "Broadcast" not in plans
    assert tuples(read_landed_records(landing).groupBy("raw_json").count()) == [
        ('{"id":1}', 100),
        ('{"id":2}', 3),
    ]


def test_only_finished_extracts_overwrite_landed_files(spark, tmp_path, caplog):
    landing = Landing(spark, str(tmp_path))
    repositories_df = create_repositories_df(spark, "team/a", "b")
    initial_page_sizes = {
        "team/a/labels": [3],
        "team/a/issues": [100, 100, 7],
        "team/a/issues/comments": [100, 0],
    }
    with pytest.raises(ExtractFailedError, match="1 truncated"):
        raise_if_incomplete(
            extract(
                repositories_df,
                create_mock_transport(
                    initial_page_sizes | {"b/labels": [100, 100, 100]}
                ),
                landing,
            )
        )
    assert "1 truncated, such as the labels of b" in caplog.text

    report_df = extract(
        repositories_df,
        create_mock_transport({"team/a/issues": [100, None], "b/labels": [1]}),
        landing,
    )
    assert tuples(report_df.filter("status <> 'complete'")) == [
        ("team/a", "comments", "skipped", 0, 0, None, None, None),
        (
            "team/a",
            "issues",
            "failed",
            2,
            0,
            "refused",
            403,
            '{"message": "slow down"}',
        ),
    ]
    assert spark.read.parquet(str(tmp_path / "reports" / "*")).count() == 16
    with pytest.raises(ExtractFailedError, match="issues of team/a"):
        raise_if_incomplete(report_df)
    assert tuples(
        read_landed_records(landing).groupBy("repository", "entity").count()
    ) == [
        ("b", "labels", 1),
        ("team/a", "comments", 100),
        ("team/a", "issues", 207),
    ]
    lines = (
        (tmp_path / "raw/issues/team%2Fa/issues_raw.json")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert lines[99:101] == ['{"id":1099,"title":"café"}', '{"id":2000,"title":"café"}']


def test_extract_without_page_limit_reads_all_pages_and_writes_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(extraction, "PAGES_PER_PART", 10)
    landing = Landing(spark, str(tmp_path))
    transport = create_mock_transport(
        {"a/labels": [100] * 3 + [0], "a/issues": [100] * 101 + [5]}
    )
    report_df = extract(
        create_repositories_df(spark, "a"),
        transport,
        landing,
        endpoints_with_page_limit(None),
    )
    raise_if_incomplete(report_df)
    counts = tuples(
        report_df.filter("record_count > 0"), "entity", "pages_read", "record_count"
    )
    assert counts == [("issues", 102, 10_105), ("labels", 4, 300)]
    assert landing.parts(["issues"]).count() == 11
    lines = tuples(
        read_landed_records(landing).filter("entity = 'issues'"), "line_no", "raw_json"
    )
    ids = [json.loads(line)["id"] for _, line in lines]
    assert len(ids) == 10_105 and ids == sorted(set(ids))


@pytest.mark.parametrize(
    "header, pauses",
    [
        ("90", [90]),
        ("Thu, 01 Jan 1970 00:02:00 GMT", [120]),
        ("soon", [1]),
        ("86400", []),
    ],
)
def test_client_respects_retry_after_header(monkeypatch, header, pauses):
    sleep_calls = []
    responses = iter([Response(403, "", header), Response(200, "")])
    monkeypatch.setattr(time, "sleep", sleep_calls.append)
    monkeypatch.setattr(time, "time", lambda: 0)
    response = HttpClient(send=lambda request, timeout_seconds: next(responses)).call(
        "https://tracker.example"
    )
    assert (sleep_calls, response.status) == (pauses, 200 if pauses else 403)


@pytest.mark.parametrize(
    "answers, status",
    [
        ([500, 429, 200], 200),
        ([403], 403),
        ([TimeoutError(), 200], 200),
        ([502, 503, OSError()], NO_RESPONSE),
    ],
)
def test_client_retries_only_transient_errors(answers, status):
    remaining = list(answers)

    def send(request, timeout_seconds):
        status_or_error = remaining.pop(0)
        if isinstance(status_or_error, Exception):
            raise status_or_error
        return Response(status_or_error, "")

    assert (
        HttpClient(attempts=3, first_pause_seconds=0, send=send)
        .call("https://tracker.example")
        .status
        == status
    )
    assert not remaining


def test_token_is_read_from_environment_at_request_time(monkeypatch):
    client = HttpClient(
        "TRACKER_TOKEN",
        send=lambda request, _: Response(200, request.get_header("Authorization")),
    )
    # Dummy token for this test.
    monkeypatch.setenv("TRACKER_TOKEN", "not-a-secret")
    assert client.call("https://tracker.example").body == "Bearer not-a-secret"
    assert "not-a-secret" not in repr(client)


def test_token_is_forwarded_only_on_same_origin_redirects(monkeypatch):
    redirects = {
        "https://tracker.example/old": "/new",
        "https://tracker.example/new": "https://other.example/",
    }
    auth_header_sent = []

    def mock_https_open(handler, request):
        auth_header_sent.append(request.has_header("Authorization"))
        target = redirects.get(request.full_url)
        headers = message_from_string(f"Location: {target}" if target else "")
        response = addinfourl(
            BytesIO(b"gone"), headers, request.full_url, 301 if target else 404
        )
        response.msg = ""
        return response

    monkeypatch.setattr(HTTPSHandler, "https_open", mock_https_open)
    # Dummy token for this test.
    monkeypatch.setenv("TRACKER_TOKEN", "not-a-secret")
    assert HttpClient("TRACKER_TOKEN").call("https://tracker.example/old") == Response(
        404, "gone"
    )
    assert auth_header_sent == [True, True, False]
