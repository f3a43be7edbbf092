"""Reference implementations of the queries in DuckDB SQL.

Each package keeps its statements in ``sql/NAME.sql``. They are written for clarity and share no logic with the Spark
code, so tests use them as executable specifications to validate its results. No job runs them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a query over a dataset's tables, recursively inlining each ``$other`` statement reference as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
