"""Helpers for comparing a DataFrame with a SQL query result or another DataFrame, ignoring row order."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from issuemill.sources.dataset import SCHEMAS
from issuemill.statements import load_statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(load_statement(name), data_dir))


def assert_frames_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the rows and the column names, order and types match. Floats are compared with a tolerance."""
    actual, expected = _strip_time_zones(actual), _strip_time_zones(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, got, wanted)), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(expected_rows)


def tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_nulls_first(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    columns = [
        col.cast("timestamp[us]") if pa.types.is_timestamp(col.type) else col
        for col in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    # Records read from landing files may differ in JSON whitespace and key order. Other payloads are compared exactly.
    if "raw_json" in columns and "record_id" in columns:
        columns["raw_json"] = [
            text and json.dumps(json.loads(text), sort_keys=True)
            for text in columns["raw_json"]
        ]
    return _sort_nulls_first(zip(*columns.values()))


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
