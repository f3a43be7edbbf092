"""Transports that fetch pages from the issue tracker's API or replay recorded responses."""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from http import HTTPStatus
from typing import Protocol
from urllib.parse import quote, urlencode

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from issuemill.operators.combine import lookup_join, with_shuffle_hint
from issuemill.operators.ranking import first_per_group
from issuemill.sources.http import HttpClient, Response

PAGE_SIZE = 100
PAGE_COLUMNS = ("repository", "endpoint", "page_no", "http_status", "response_body")
PAGE_SCHEMA = "repository string, endpoint string, page_no int, http_status int, response_body string"


@dataclass(frozen=True)
class Endpoint:
    path: str
    page_cap: int | None
    filters: Mapping[str, str] = field(default_factory=dict)

    @property
    def entity(self) -> str:
        return self.path.rpartition("/")[2]


# API endpoints in fetch order, each with its page limit for a quick extract.
ENDPOINTS = (
    Endpoint("labels", 2),
    Endpoint("milestones", 30, {"state": "all"}),
    Endpoint("issues", 100, {"state": "all"}),
    Endpoint("issues/comments", 100),
)


def endpoints_with_page_limit(max_pages: int | None) -> tuple[Endpoint, ...]:
    """Return all endpoints with their page limit set to ``max_pages``. None means unlimited."""
    if max_pages is not None and max_pages < 1:
        raise ValueError("An extract needs at least one page.")
    return tuple(replace(endpoint, page_cap=max_pages) for endpoint in ENDPOINTS)


class Transport(Protocol):
    def fetch(
        self, repositories: DataFrame, endpoints: Sequence[Endpoint]
    ) -> DataFrame:
        """Fetch the responses for ``repositories``, returning one ``PAGE_SCHEMA`` row per page.

        Missing pages are treated as empty. Extra pages are allowed, since the extraction selects the ones it needs.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the responses recorded in one run, deduplicated to the first response for each page."""

    recording: DataFrame
    run_no: int

    def repositories(self) -> DataFrame:
        return self.recording.where(col("run_no") == self.run_no).select("repository")

    def fetch(
        self, repositories: DataFrame, endpoints: Sequence[Endpoint]
    ) -> DataFrame:
        paths = [endpoint.path for endpoint in endpoints]
        responses = self.recording.where(
            (col("run_no") == self.run_no) & col("endpoint").isin(paths)
        )
        matched_responses = lookup_join(
            responses, with_shuffle_hint(repositories), "repository", "left_semi"
        )
        return first_per_group(
            matched_responses, ["repository", "endpoint", "page_no"], ["request_id"]
        ).select(*PAGE_COLUMNS)


@dataclass(frozen=True)
class HttpTransport:
    """Fetches pages from ``base_url/REPOSITORY/ENDPOINT`` for at most ``concurrency`` repositories at a time."""

    base_url: str
    client: HttpClient = HttpClient()
    concurrency: int = 8
    pause_seconds: float = 0.5

    def fetch(
        self, repositories: DataFrame, endpoints: Sequence[Endpoint]
    ) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for repository in batch["repository"]:
                    for page in self._walk(repository, endpoints):
                        yield pd.DataFrame([page], columns=PAGE_COLUMNS)

        return repositories.repartition(self.concurrency, "repository").mapInPandas(
            fetch_partition, PAGE_SCHEMA
        )

    def _walk(self, repository: str, endpoints: Sequence[Endpoint]) -> Iterator[tuple]:
        """Paginate each endpoint until a partial page or the page limit.

        After a failure, skip the repository's remaining requests, since their results would be discarded.
        """
        for endpoint in endpoints:
            page_no, record_count = 0, PAGE_SIZE
            while record_count >= PAGE_SIZE and page_no != endpoint.page_cap:
                time.sleep(self.pause_seconds if page_no else 0)
                page_no += 1
                query = urlencode(
                    {**endpoint.filters, "per_page": PAGE_SIZE, "page": page_no}
                )
                response = self.client.call(
                    f"{self.base_url}/{quote(repository)}/{endpoint.path}?{query}"
                )
                yield repository, endpoint.path, page_no, response.status, response.body
                record_count = _record_count(response)
                if record_count is None:
                    return


def _record_count(response: Response) -> int | None:
    try:
        records = json.loads(response.body)
    except ValueError:
        return None
    return (
        len(records)
        if response.status == HTTPStatus.OK and isinstance(records, list)
        else None
    )
