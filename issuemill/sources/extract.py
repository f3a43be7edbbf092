"""Extract paginated API responses into one JSON Lines landing file per repository and entity."""

import logging
from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    format_string,
    inline,
    isnull,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    try_variant_get,
    url_decode,
    url_encode,
    when,
)

from issuemill.functions.payload import parse_json_strict
from issuemill.functions.text import extract_entity, extract_repository
from issuemill.operators.combine import lookup_join, with_shuffle_hint, union_all
from issuemill.sources.frames import write_with_metrics
from issuemill.sources.landing import Landing
from issuemill.sources.scratch import materialize
from issuemill.sources.transports import (
    ENDPOINTS,
    PAGE_SIZE,
    Endpoint,
    RecordedTransport,
    Transport,
)

log = logging.getLogger(__name__)

LANDED_STATUSES = ("complete", "truncated")
PAGES_PER_PART = 250

_EXTRACT_KEYS = ["repository", "endpoint"]


class ExtractFailedError(Exception):
    """Raised when some extracts failed or were truncated by a page cap. All other extracts were landed."""


def extract(
    repositories: DataFrame,
    transport: Transport,
    landing: Landing,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
) -> DataFrame:
    """Land every entity of every ``repository`` and return a ``status`` report, also saved in the landing folder.

    * ``complete``: read up to the first page that was not full, and landed.
    * ``truncated``: landed, but the last page allowed by the page cap was still full.
    * ``failed``: a request failed or its body was not a JSON array. The report includes the ``http_status``, the full
      response body as ``message``, and a ``cause`` of ``refused``, ``bad_body`` or ``http_error``.
    * ``skipped``: an earlier entity of the same repository failed.

    A landed entity overwrites the repository's previous file; the others leave it unchanged. Responses are materialized
    first, so pages are fetched only once and nothing is landed until its last page has been validated.
    """
    repositories = repositories.select("repository").distinct()
    pages = materialize(_with_records(transport.fetch(repositories, endpoints)))
    statuses = _extract_statuses(repositories, pages, endpoints)
    report_path = landing.new_report_path()
    max_pages_read, error_summary = write_with_metrics(
        statuses, report_path, F.max("pages_read"), failure_summary()
    )
    report = statuses.sparkSession.read.schema(statuses.schema).parquet(report_path)
    lines = _lines(report.filter(col("status").isin(*LANDED_STATUSES)), pages)
    landing.write(lines, has_later_parts=(max_pages_read or 0) > PAGES_PER_PART)
    if error_summary:
        log.warning("Extracts: %s; all are listed in %s", error_summary, report_path)
    return report.drop("endpoint")


def failure_summary() -> Column:
    """Aggregate a report into counts of failed and truncated extracts, with an example of each. Empty if none."""

    def summarize_status(status: str) -> Column:
        reason = concat(
            lit(" ("),
            "cause",
            lit(", status "),
            col("http_status").cast("string"),
            lit(")"),
        )
        has_status = col("status") == status
        example = F.min(
            when(has_status, concat_ws("", "entity", lit(" of "), "repository", reason))
        )
        return concat(
            count_if(has_status).cast("string"),
            lit(f" {status}, such as the "),
            example,
        )

    return concat_ws("; ", summarize_status("failed"), summarize_status("truncated"))


def raise_if_incomplete(report: DataFrame) -> None:
    if error_summary := report.agg(failure_summary()).first()[0]:
        raise ExtractFailedError(f"Extracts: {error_summary}")


def replay_runs(
    recorded_pages: DataFrame,
    landing: Landing,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
) -> DataFrame:
    """Replay all recorded runs in order into one landing folder and return their reports, tagged with ``run_no``."""
    run_numbers = sorted(recorded_pages.agg(collect_set("run_no")).first()[0]) or [1]
    transports = [RecordedTransport(recorded_pages, run_no) for run_no in run_numbers]
    return union_all(
        extract(transport.repositories(), transport, landing, endpoints).withColumn(
            "run_no", lit(transport.run_no)
        )
        for transport in transports
    )


def landed_repository(source_file: str = "source_file") -> Column:
    """Parse the repository from a file path. The folder name is URL-encoded, as repository names may contain slashes."""
    return url_decode(extract_repository(source_file))


def read_landed_records(landing: Landing) -> DataFrame:
    """Read the landed records as ``raw_json`` with their ``repository``, ``entity`` and ``line_no``.

    Line numbering sorts each file in a single task, so use this only for extracts bounded by a page cap.
    """
    line_no = (
        row_number()
        .over(Window.partitionBy("source_file").orderBy("position"))
        .cast("bigint")
    )
    return landing.lines().select(
        landed_repository().alias("repository"),
        extract_entity().alias("entity"),
        line_no.alias("line_no"),
        col("line").alias("raw_json"),
    )


def _with_records(responses: DataFrame) -> DataFrame:
    """Parse each response into ``records``, an array of single-line JSON strings that is null for a failed page."""
    elements = try_variant_get(
        parse_json_strict("response_body"), "$", "array<variant>"
    )
    records = transform(elements, lambda element: to_json(element))
    is_ok = col("http_status") == HTTPStatus.OK.value
    pages = responses.withColumn("records", when(is_ok, records))
    message = when(isnull("records"), col("response_body"))
    return pages.withColumns(
        {"record_count": array_size("records"), "message": message}
    ).drop("response_body")


def _extract_statuses(
    repositories: DataFrame, pages: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Determine the last page and resulting ``status`` for each repository and endpoint.

    A page is reachable if it is page 1 or follows a full page. An extract ends at the first reachable page that is not
    full or is at the page cap. Joins and aggregations avoid collecting all pages of an extract in one task.
    """
    endpoint_structs = [
        struct(
            lit(step).alias("step"),
            lit(endpoint.path).alias("endpoint"),
            lit(endpoint.entity).alias("entity"),
            lit(endpoint.page_cap).cast("int").alias("page_cap"),
        )
        for step, endpoint in enumerate(endpoints)
    ]
    extracts = repositories.select("repository", inline(array(*endpoint_structs)))
    page_no = col("page_no")
    is_full = col("record_count") >= PAGE_SIZE
    full_pages = pages.filter(is_full & (page_no >= 1)).select(
        *_EXTRACT_KEYS, "page_no"
    )
    reachable_pages = full_pages.withColumn("page_no", page_no + 1).union(
        extracts.select(*_EXTRACT_KEYS, lit(1))
    )
    non_full_pages = reachable_pages.join(
        with_shuffle_hint(full_pages), full_pages.columns, "left_anti"
    )
    stops = non_full_pages.groupBy(*_EXTRACT_KEYS).agg(F.min(page_no).alias("stop"))
    bounds = extracts.join(with_shuffle_hint(stops), _EXTRACT_KEYS).withColumn(
        "last_page", least("stop", "page_cap")
    )

    is_failure = (page_no == col("last_page")) & isnull("record_count")
    extract_stats = (
        lookup_join(
            pages.drop("records"), with_shuffle_hint(bounds), _EXTRACT_KEYS, "right"
        )
        .groupBy(*bounds.columns)
        .agg(
            F.sum(
                when(page_no.between(1, col("last_page")), col("record_count"))
            ).alias("record_count"),
            F.max(when(is_failure, struct("http_status", "message"))).alias("failure"),
        )
    )
    has_failed = col("failure").isNotNull()
    first_failed_step = F.min(when(has_failed, col("step"))).over(
        Window.partitionBy("repository")
    )
    status = (
        when(col("step") > first_failed_step, "skipped")
        .when(has_failed, "failed")
        .when(col("stop") > col("last_page"), "truncated")
        .otherwise("complete")
    )
    failure = when(col("status") == "failed", col("failure"))
    cause = (
        when(failure["http_status"] == HTTPStatus.FORBIDDEN.value, "refused")
        .when(failure["http_status"] == HTTPStatus.OK.value, "bad_body")
        .when(failure.isNotNull(), "http_error")
    )
    landed_count = when(col("status").isin(*LANDED_STATUSES), col("record_count"))
    return extract_stats.withColumn("status", status).select(
        *_EXTRACT_KEYS,
        "entity",
        "status",
        when(col("status") == "skipped", 0)
        .otherwise(col("last_page"))
        .alias("pages_read"),
        coalesce(landed_count, lit(0)).alias("record_count"),
        cause.alias("cause"),
        *(failure[name].alias(name) for name in ("http_status", "message")),
    )


def _lines(extracts: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the lines of each landing file. The outer join and outer explode keep a null line for an empty extract."""
    page_keys = extracts.withColumn("page_no", explode(sequence(lit(1), "pages_read")))
    file_name = format_string(
        "raw/%s/%s/%s_raw.json", "entity", url_encode("repository"), "entity"
    )
    part = floor((col("page_no") - 1) / PAGES_PER_PART)
    return (
        page_keys.join(with_shuffle_hint(pages), [*_EXTRACT_KEYS, "page_no"], "left")
        .select(
            file_name.alias("file_name"),
            "page_no",
            posexplode_outer("records").alias("index", "line"),
        )
        .select(
            "file_name",
            part.alias("part"),
            struct("page_no", "index").alias("position"),
            "line",
        )
    )
