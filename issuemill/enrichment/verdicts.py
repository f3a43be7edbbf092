"""Prompt construction, classifier response validation and selection of the latest logged verdict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    format_string,
    lit,
    max_by,
    struct,
    try_variant_get,
    when,
)

from issuemill.functions.payload import json_type, parse_json_strict
from issuemill.functions.text import null_to_empty
from issuemill.operators.columns import with_column_evaluated_once

# Severity levels, from most to least severe.
SEVERITIES = ("critical", "high", "medium", "low")

VERDICT_TYPES = {
    "severity": "string",
    "confidence": "double",
    "reasoning": "string",
    "evidence": "string",
}

# Prompt template with placeholders for the title and body.
PROMPT_FORMAT = "\n    Title:\n    %s\n\n    Body:\n    %s\n\n    "


def build_prompt() -> Column:
    """Build the prompt from an issue's ``title`` and ``body``, without truncation or escaping."""
    return format_string(PROMPT_FORMAT, null_to_empty("title"), null_to_empty("body"))


def severity_rank(column: str = "severity") -> Column:
    """Rank a severity from 1 (critical) to 4 (low), or 0 if it is unrecognized."""
    return array_position(lit(list(SEVERITIES)), col(column))


def with_verdicts(responses: DataFrame) -> DataFrame:
    """Validate ``reply_text``, adding ``outcome`` (``valid`` or the first error) and, if valid, the verdict fields."""
    fields = {
        name: try_variant_get("reply", f"$.{name}", "variant") for name in VERDICT_TYPES
    }
    values = {
        name: field.try_cast(VERDICT_TYPES[name]) for name, field in fields.items()
    }
    json_types = {
        name: coalesce(json_type(field), lit("null")) for name, field in fields.items()
    }
    outcome = (
        when(col("reply_text").isNull(), "no_reply")
        .when(~json_type("reply").eqNullSafe("object"), "bad_json")
        .when(lit("null").isin(*json_types.values()), "missing_field")
        .when(~values["severity"].isin(*SEVERITIES), "bad_severity")
        .when(
            (json_types["confidence"] != "number")
            | ~values["confidence"].between(0, 1),
            "bad_confidence",
        )
        .when(
            (json_types["reasoning"] != "string")
            | (json_types["evidence"] != "string"),
            "bad_text",
        )
        .otherwise("valid")
    )
    validated = with_column_evaluated_once(
        with_column_evaluated_once(responses, "reply", parse_json_strict("reply_text")),
        "outcome",
        outcome,
    )
    verdict_columns = {
        name: when(col("outcome") == "valid", value) for name, value in values.items()
    }
    return validated.withColumns(verdict_columns).drop("reply")


def get_latest_severities(enrichment_log: DataFrame) -> DataFrame:
    """Return each issue's latest logged severity, breaking ties by highest severity. Invalid values are ignored."""
    sort_key = struct("enriched_at", -severity_rank())
    return (
        enrichment_log.filter(
            col("issue_id").isNotNull() & col("severity").isin(*SEVERITIES)
        )
        .groupBy("issue_id")
        .agg(max_by("severity", sort_key).alias("severity"))
    )
