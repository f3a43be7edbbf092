"""Declarative key checks, evaluated together with one scan per table and one shuffle.

Run separately, the 35 checks would scan the fact tables a dozen times and join on skewed keys such as a bot's user id.
Instead, columns that share a key domain are unpivoted and counted per value in a single aggregation. Each aggregated
row is enough to evaluate the uniqueness, not-null and referential integrity checks for that value.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    flatten,
    from_json,
    inline,
    lit,
    when,
)

from issuemill.operators.combine import union_all
from issuemill.sources.frames import constant_frame

CHECK_COLUMNS = ("model", "column_name", "check_type")

# A model is one DataFrame or the union of several. A DataFrame shared between models is scanned once.
Model = DataFrame | tuple[DataFrame, ...]


class Key(NamedTuple):
    model: str
    column: str


class Check(NamedTuple):
    """A check on ``subject``, aggregated with the ``parent`` key. In a relationship, ``parent`` is the referenced key."""

    check_type: str
    subject: Key
    parent: Key


def unique(key: Key, beside: Key | None = None) -> Check:
    """Require non-null values to be unique. Pass a key with the same values as ``beside`` to add no shuffle rows."""
    return Check("unique", key, beside or key)


def not_null(key: Key, beside: Key | None = None) -> Check:
    return Check("not_null", key, beside or key)


def relationship(child: Key, parent: Key) -> Check:
    """Require every non-null value of ``child`` to exist in ``parent``."""
    return Check("relationships", child, parent)


def find_violations(models: Mapping[str, Model], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and violating ``value`` (cast to string), with its ``row_count``."""
    domains = _columns_by_parent_key(checks)
    slot_count = max(map(len, domains.values()))
    counts = array(
        *(count_if(col("slot") == slot) for slot in range(slot_count))
    ).alias("counts")
    per_check = (
        _stack_key_values(models, domains)
        .groupBy("domain", "value")
        .agg(counts)
        .select(
            "value", "counts", inline(_checks_by_domain(checks, domains)[col("domain")])
        )
        .withColumn("row_count", col("counts")[col("slot")])
    )
    check_type = col("check_type")
    row_count = col("row_count")
    parent_count = col("counts")[0]
    is_violation = (
        when(col("value").isNull(), check_type == "not_null")
        .when(check_type == "unique", row_count > 1)
        .when(check_type == "relationships", parent_count == 0)
    )
    return per_check.filter((row_count > 0) & is_violation).select(
        *CHECK_COLUMNS, "value", "row_count"
    )


def summarize_checks(models: Mapping[str, Model], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check. ``failures`` counts duplicated values for ``unique`` and violating rows otherwise."""
    violations = find_violations(models, checks)
    failures = when(col("check_type") == "unique", 1).otherwise(col("row_count"))
    all_checks = flatten(_checks_by_domain(checks, _columns_by_parent_key(checks)))
    zero_counts = constant_frame(
        violations.sparkSession, inline(all_checks), lit(0).alias("failures")
    )
    return (
        union_all([violations.withColumn("failures", failures), zero_counts])
        .groupBy(*CHECK_COLUMNS)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _columns_by_parent_key(checks: Sequence[Check]) -> dict[Key, list[Key]]:
    """Group the checked columns by parent key. A column's list index is its slot, with the parent in slot 0."""
    domains: dict[Key, list[Key]] = {}
    for check in checks:
        domain_keys = domains.setdefault(check.parent, [check.parent])
        if check.subject not in domain_keys:
            domain_keys.append(check.subject)
    return domains


def _stack_key_values(
    models: Mapping[str, Model], domains: Mapping[Key, list[Key]]
) -> DataFrame:
    stack_rows_by_df = defaultdict(list)
    for domain, domain_keys in enumerate(domains.values()):
        for slot, key in enumerate(domain_keys):
            model = models[key.model]
            for df in model if isinstance(model, tuple) else (model,):
                stack_rows_by_df[df].append(
                    f"{domain}, {slot}, cast(`{key.column}` as string)"
                )
    return union_all(
        df.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as (domain, slot, value)")
        for df, rows in stack_rows_by_df.items()
    )


def _checks_by_domain(
    checks: Sequence[Check], domains: Mapping[Key, list[Key]]
) -> Column:
    check_specs = [
        [
            dict(
                zip(CHECK_COLUMNS, (*check.subject, check.check_type)),
                slot=domain_keys.index(check.subject),
            )
            for check in checks
            if check.parent == parent
        ]
        for parent, domain_keys in domains.items()
    ]
    schema = "array<array<struct<model string, column_name string, check_type string, slot int>>>"
    return from_json(lit(json.dumps(check_specs)), schema)
