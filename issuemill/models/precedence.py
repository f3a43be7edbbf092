"""Deduplicate records, keeping the greatest row by load time, update time, payload text and file name (nulls lowest).

Payloads make up most of bronze but rarely affect the ranking. Rows are therefore ranked by the two timestamps alone,
in an aggregation that carries only the requested columns and can also serve as streaming state. The aggregation flags
ties between top-ranked rows that would give different results. Payloads are reread only for those records, and only
from the affected files.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, to_json, xxhash64
from pyspark.sql.types import ArrayType

from issuemill.operators.combine import with_shuffle_hint, union_all
from issuemill.operators.ranking import greatest_per_group
from issuemill.sources.bronze import Bronze
from issuemill.sources.scratch import Slot

RANKING_COLUMNS = ("ingestion_timestamp", "updated_at", "source_file")

# Up to this many tied records, two 8-byte hashes per record are broadcast to avoid shuffling unrelated payloads.
# Above this threshold, nothing is broadcast.
MOST_BROADCAST_TIES = 500_000

_FULL_ORDER = ("ingestion_timestamp", "updated_at", "raw_json", "source_file")


def leaders(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return ``keys`` and ``columns`` of one top-ranked row per group, plus a ``tie`` struct.

    ``tie`` is null if all top-ranked rows agree. Otherwise it holds their ingestion timestamp, and their source file
    if they share one. ``df`` must contain ``RANKING_COLUMNS``.
    """
    # xxhash64 skips nulls, so hash each value separately and serialize arrays to JSON first.
    values = (
        to_json(name) if isinstance(df.schema[name].dataType, ArrayType) else name
        for name in columns
    )
    hashes = {
        "_file": xxhash64("source_file"),
        "_values": xxhash64(lit(0), *map(xxhash64, values)),
    }
    extra_fields = "".join(
        f", `{name}`" for name in columns if name not in RANKING_COLUMNS
    )
    aggregated = (
        df.withColumns(hashes)
        .groupBy(*keys)
        .agg(
            expr(
                f"max(struct(ingestion_timestamp, updated_at, _file, _values, source_file{extra_fields})) as first"
            ),
            expr(
                "max(struct(ingestion_timestamp, updated_at, ~_file as _file, ~_values as _values)) as last"
            ),
        )
    )
    tie_expr = """
        case when first._file <> ~last._file then struct(first.ingestion_timestamp, string(null) as source_file)
             when first._values <> ~last._values then struct(first.ingestion_timestamp, first.source_file) end as tie
    """
    return aggregated.selectExpr(
        *keys, *(f"first.`{name}`" for name in columns), tie_expr
    )


def settle(
    top_rows: DataFrame,
    keys: Sequence[str],
    bronze: Bronze,
    parse: Callable[[Bronze], DataFrame],
    slot: Slot,
) -> DataFrame:
    """Checkpoint the output of ``leaders`` to ``slot`` and return it with ties resolved by the payloads in ``bronze``.

    ``parse`` must return the typed rows of a bronze source, including their raw payloads.
    """
    stored, tie_count, single_file_tie_count, earliest_load = slot.store(
        top_rows,
        count("tie"),
        count("tie.source_file"),
        F.min("tie.ingestion_timestamp").cast("string"),
    )
    if not tie_count:
        return stored.drop("tie")
    ties = stored.filter("tie is not null").select(keys[0], "tie.*")

    def prefilter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Keep rows that may match a tie on ``columns``. The exact join after ranking removes false positives."""
        if tie_count > MOST_BROADCAST_TIES:
            return df
        key_hash = xxhash64(*columns)
        return df.join(
            broadcast(ties.select(key_hash.alias("_tied"))),
            key_hash == col("_tied"),
            "left_semi",
        )

    recent = bronze.loaded_since(datetime.fromisoformat(earliest_load))
    load_keys = (
        ("ingestion_timestamp", "source_file")
        if single_file_tie_count == tie_count
        else ("ingestion_timestamp",)
    )
    join_keys = [keys[0], "ingestion_timestamp"]
    group_keys = list(dict.fromkeys([*keys, "ingestion_timestamp"]))
    candidates = prefilter(
        parse(Bronze(lambda name: prefilter(recent.table(name), load_keys))), join_keys
    )
    greatest = greatest_per_group(
        candidates, group_keys, _FULL_ORDER, stored.drop(*group_keys, "tie").columns
    )
    # Use an inner join: Spark would push a semi join below the ranking and shuffle every duplicate payload.
    resolved = greatest.join(
        with_shuffle_hint(ties.select(*join_keys)), join_keys
    ).select(*stored.drop("tie").columns)
    return (
        slot.extend(union_all([stored.limit(0), resolved]))
        .filter("tie is null")
        .drop("tie")
    )
