"""Test data builders. All users, repositories and text in the tests are synthetic."""

import gzip
import json
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from issuemill.sources.bronze import BRONZE_SCHEMA, Bronze
from issuemill.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def user(user_id: int, **fields) -> dict:
    return {
        "id": user_id,
        "login": f"user{user_id}",
        "type": "User",
        "site_admin": False,
    } | fields


def issue(issue_id: int | None, **fields) -> dict:
    return {
        "id": issue_id,
        "number": issue_id,
        "url": f"u/{issue_id}",
        "user": user(10),
        "labels": [],
        "state": "open",
        "title": f"Issue {issue_id}",
        "body": "Something is off",
        "comments": 0,
        "locked": False,
        "created_at": "2024-02-27T10:00:00Z",
        "updated_at": "2024-02-27T10:00:00Z",
        "closed_at": None,
    } | fields


def comment(comment_id: int | None, issue_id: int, **fields) -> dict:
    return {
        "id": comment_id,
        "issue_url": f"u/{issue_id}",
        "user": user(11),
        "body": "Same here",
        "created_at": "2024-02-27T11:30:00Z",
        "updated_at": "2024-02-27T11:30:00Z",
    } | fields


def label(label_id: int, name: str | None) -> dict:
    return {"id": label_id, "name": name, "color": "001e05", "default": False}


def verdict(severity: object = "high", **fields) -> str:
    return json.dumps(
        {
            "severity": severity,
            "confidence": 0.9,
            "reasoning": "why",
            "evidence": "what",
        }
        | fields
    )


def day(day_of_month: int) -> datetime:
    """Return the ingestion timestamp for the given day of January 2025."""
    return datetime(2025, 1, day_of_month)


def loaded(
    ingestion_day: int,
    *payloads: dict | str | None,
    file: str = "raw/any/repo/file.json",
) -> list[tuple]:
    """Build the bronze rows for a single load."""
    return [
        (
            json.dumps(payload) if isinstance(payload, dict) else payload,
            day(ingestion_day),
            file,
        )
        for payload in payloads
    ]


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_bronze(spark: SparkSession, **tables: list[tuple]) -> Bronze:
    return Bronze(
        lambda entity: make_dataframe(spark, tables.get(entity, []), BRONZE_SCHEMA)
    )


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write a dataset with one Parquet file per table. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def append_to_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to each given table in a dataset with one folder per table."""
    for name, schema in SCHEMAS.items():
        table_folder = folder / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        if name in tables:
            # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
            temp_path = table_folder / ".draft"
            pq.write_table(arrow_table(tables[name], schema), temp_path)
            temp_path.rename(table_folder / f"{uuid4().hex}.parquet")
    return str(folder)


def write_landing_file(folder: Path, name: str, *lines: dict | bytes) -> None:
    """Write a landing file, gzip-compressed if ``name`` ends in ``.gz``."""
    content = b"".join(
        (json.dumps(line).encode() if isinstance(line, dict) else line) + b"\n"
        for line in lines
    )
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
