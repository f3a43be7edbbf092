"""Command-line interface. Each command is a function in this module or a query; its signature defines the arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

import issuemill
from issuemill.catalog import QUERIES
from issuemill.enrichment import job as enrichment
from issuemill.enrichment.classifiers import (
    Classifier,
    KeywordClassifier,
    RemoteModel,
    create_hosted_classifier,
)
from issuemill.learning.severity import SeverityModel
from issuemill.models import silver
from issuemill.models.added_columns import add_column
from issuemill.models.entities import COMMENTS, ISSUES
from issuemill.plans.build import build as build_warehouse
from issuemill.plans.daily import run_daily
from issuemill.quality.star_schema import ChecksFailedError
from issuemill.session import session_builder
from issuemill.sources import extract as extraction
from issuemill.sources.bronze import MalformedLinesError, UnreadableFilesError
from issuemill.sources.http import HttpClient, ServiceError
from issuemill.sources.landing import Landing
from issuemill.sources.transports import HttpTransport, endpoints_with_page_limit
from issuemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def extract(
    spark: SparkSession,
    base_url: str,
    repository_list: str,
    landing_dir: str,
    token_variable: str | None = None,
    concurrency: int = HttpTransport.concurrency,
    max_pages: int | None = None,
) -> None:
    """Extract labels, milestones, issues and comments for the repositories listed in a text file, one per line.

    All pages of each endpoint are written to the landing zone. Results truncated by --max-pages are still written,
    but the command fails.
    """
    extractor = _build_extractor(
        spark, base_url, repository_list, token_variable, concurrency, max_pages
    )
    extraction.raise_if_incomplete(extractor(Landing(spark, landing_dir)))


def load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_at: datetime | None = None,
    strict: bool = False,
) -> None:
    """Append new and changed landing files to bronze. With --strict, a malformed line aborts that entity's load."""
    bronze = Warehouse(spark, warehouse_dir).bronze
    landing = Landing(spark, landing_dir)
    result = bronze.load(
        landing,
        run_at or datetime.now(timezone.utc),
        on_error="abort" if strict else "continue",
    )
    result.raise_if_unreadable()


def widen(
    spark: SparkSession,
    warehouse_dir: str,
    fact: str,
    column: str,
    path: str,
    data_type: str,
) -> None:
    """Add a column, read from a dotted payload path, to fact_issues or fact_comments for all subsequent runs."""
    entities = {"fact_issues": ISSUES, "fact_comments": COMMENTS}
    if fact not in entities:
        raise SystemExit(f"The fact must be one of {', '.join(entities)}.")
    add_column(Warehouse(spark, warehouse_dir), entities[fact], column, path, data_type)


def build(spark: SparkSession, warehouse_dir: str, full_refresh: bool = False) -> None:
    """Refresh the star schema and its marts from bronze, and run the data quality checks."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_warehouse(warehouse, warehouse.bronze, full_refresh).raise_if_failed()


def enrich(
    spark: SparkSession,
    warehouse_dir: str,
    model: str,
    model_url: str | None = None,
    token_variable: str | None = None,
    batch_size: int | None = None,
    tasks: int = RemoteModel.tasks,
    chunk_size: int = RemoteModel.chunk_size,
) -> None:
    """Classify pending issues and publish the enriched mart. The model is "keywords", "local" or a hosted model."""
    warehouse = Warehouse(spark, warehouse_dir)
    classifier = _build_classifier(
        warehouse, model, model_url, token_variable, tasks=tasks, chunk_size=chunk_size
    )
    enrichment.enrich(
        warehouse, warehouse.gold("fact_issues").read(), classifier, batch_size
    )
    enrichment.publish(warehouse)


def daily(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    model: str,
    model_url: str | None = None,
    token_variable: str | None = None,
    batch_size: int | None = None,
    tasks: int = RemoteModel.tasks,
    chunk_size: int = RemoteModel.chunk_size,
    run_at: datetime | None = None,
    tracker_url: str | None = None,
    repository_list: str | None = None,
    tracker_token_variable: str | None = None,
) -> None:
    """Run extract (if a tracker is given), load, build and, if all checks pass, enrich. Rerun if interrupted."""
    if bool(tracker_url) != bool(repository_list):
        raise SystemExit(
            "An extraction needs both --tracker-url and --repository-list."
        )
    extractor = (
        _build_extractor(spark, tracker_url, repository_list, tracker_token_variable)
        if tracker_url
        else None
    )
    warehouse = Warehouse(spark, warehouse_dir)
    run_at = run_at or datetime.now(timezone.utc)
    classifier = _build_classifier(
        warehouse, model, model_url, token_variable, tasks=tasks, chunk_size=chunk_size
    )
    run_daily(
        spark,
        landing_dir,
        warehouse_dir,
        run_at,
        classifier,
        batch_size,
        extraction=extractor,
    ).raise_if_failed()


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over the silver views and the stored tables of a warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    audit_views = {
        "load_history": warehouse.bronze.history(),
        "rejected_lines": warehouse.bronze.rejects(),
    }
    tables = {name: table.read() for name, table in warehouse.tables().items()}
    for name, df in (silver.views(warehouse.bronze) | audit_views | tables).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


COMMANDS = {
    command.__name__: command
    for command in (extract, load, widen, build, enrich, daily, sql)
}
_HANDLED_ERRORS = (
    ChecksFailedError,
    MalformedLinesError,
    UnreadableFilesError,
    extraction.ExtractFailedError,
    ServiceError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 on failed checks, invalid files, incomplete extracts or service errors."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(issuemill.__name__).setLevel(logging.INFO)
    spark = session_builder(options.pop("web_ui")).getOrCreate()
    try:
        result = command(spark, **options)
    except _HANDLED_ERRORS as exc:
        log.error("%s", exc)
        return 1
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=60)
    return 0


def _build_extractor(
    spark: SparkSession,
    base_url: str,
    repository_list: str,
    token_variable: str | None,
    concurrency: int = HttpTransport.concurrency,
    max_pages: int | None = None,
) -> Callable[[Landing], DataFrame]:
    repositories = (
        spark.read.text(repository_list)
        .select(trim("value").alias("repository"))
        .filter("repository != ''")
    )
    transport = HttpTransport(base_url, HttpClient(token_variable), concurrency)
    return partial(
        extraction.extract,
        repositories,
        transport,
        endpoints=endpoints_with_page_limit(max_pages),
    )


def _build_classifier(
    warehouse: Warehouse,
    model: str,
    model_url: str | None,
    token_variable: str | None,
    **options: int,
) -> Classifier:
    if model_url:
        return create_hosted_classifier(
            model_url, model, HttpClient(token_variable), **options
        )
    if model == "keywords":
        return KeywordClassifier()
    if model == "local":
        return SeverityModel.load(warehouse.model("severity"))
    raise SystemExit(
        f"The model {model} is neither keywords nor local, so it needs --model-url."
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="issuemill", description=issuemill.__doc__)
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_command(subparsers, name, command)
    query_parser = subparsers.add_parser(
        "query",
        help="Run a model, audit, report or stream over a dataset or warehouse.",
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        _add_command(query_subparsers, name, query)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    """Register a subcommand. Required parameters become positionals; optional ones of a simple type become options."""
    signature = inspect.signature(function)
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=function)
    for parameter in list(signature.parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        parse = next(
            (
                parse
                for type_, parse in _PARSERS.items()
                if parameter.annotation in (type_, type_ | None)
            ),
            None,
        )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parse:
            parser.add_argument(
                option,
                type=parse,
                default=parameter.default,
                help="default: %(default)s",
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="a new folder for the whole result, which is otherwise shown in part",
        )
