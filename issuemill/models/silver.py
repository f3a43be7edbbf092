"""Silver layer: parse raw payloads into typed columns and deduplicate records that were loaded more than once.

Parsing dominates the cost of almost every job, so each function parses only the columns its caller requests. Values
that are missing, JSON null or cannot be cast to the target type become null.
"""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc,
    explode,
    format_string,
    isnull,
    monotonically_increasing_id,
    raise_error,
    struct,
    unix_micros,
    when,
)

from issuemill.functions.dates import load_time_to_timestamp
from issuemill.functions.payload import extract_fields
from issuemill.functions.text import extract_repository
from issuemill.models import precedence
from issuemill.models.entities import COMMENTS, ENTITIES, ISSUES, Entity, Field
from issuemill.operators.columns import with_column_evaluated_once
from issuemill.operators.combine import with_shuffle_hint, union_all
from issuemill.operators.ranking import first_per_group
from issuemill.sources.bronze import Bronze
from issuemill.sources.scratch import Slot, SparseCheckpoint

LINEAGE = ("source_file", "ingestion_timestamp")
USER_COLUMNS = ("user_id", "username", "type", "site_admin", *LINEAGE)
AUTHOR_INPUTS = ("user_id", "username", "user_type", "site_admin", *LINEAGE)

_USER_TIE_BREAKERS = ("source_file", "username", "type", "site_admin")


def extracted(bronze: Bronze, entity: Entity, *columns: str) -> DataFrame:
    """Return the bronze rows with a ``payload`` struct holding the uncast values for ``columns``."""
    return with_column_evaluated_once(
        bronze.table(entity.name), "payload", _parse_payload(entity, columns)
    )


def rows(bronze: Bronze, entity: Entity, *columns: str) -> DataFrame:
    """Return one typed row per bronze row. ``columns`` may be entity fields, bronze columns or ``repository``."""
    return extracted(bronze, entity, *columns).select(
        *(_typed_column(entity, name) for name in columns)
    )


class LatestRecordSelector:
    """Select the latest row per record, or per record and load if ``per_load`` is set. Null ids are dropped."""

    def __init__(self, entity: Entity, columns: Iterable[str], per_load: bool = False):
        self._entity = entity
        self._keys = [entity.key, "ingestion_timestamp"] if per_load else [entity.key]
        self._columns = [
            name for name in dict.fromkeys(columns) if name not in self._keys
        ]
        self.inputs = list(
            dict.fromkeys([*self._keys, *precedence.RANKING_COLUMNS, *self._columns])
        )

    def leaders(self, source: Bronze | DataFrame) -> DataFrame:
        """Step 1: select the top-ranked rows from bronze or from a DataFrame of typed ``inputs``.

        A streaming query emits a record whenever a new row arrives for it.
        """
        typed_df = (
            source
            if isinstance(source, DataFrame)
            else rows(source, self._entity, *self.inputs)
        )
        return precedence.leaders(
            typed_df.filter(f"{self._entity.key} is not null"),
            self._keys,
            self._columns,
        )

    def settle(
        self, top_rows: DataFrame, bronze: Bronze, slot: Slot | None = None
    ) -> DataFrame:
        """Step 2: checkpoint ``top_rows`` and resolve ties using the payloads in ``bronze``."""

        def parse(subset: Bronze) -> DataFrame:
            return rows(subset, self._entity, *self.inputs, "raw_json")

        return precedence.settle(
            top_rows, self._keys, bronze, parse, slot or Slot(top_rows.sparkSession)
        )


class ParsedEntity:
    """An entity's typed ``rows``, parsed once and checkpointed for reuse within a job."""

    def __init__(self, bronze: Bronze, entity: Entity, *columns: str):
        self._bronze, self.entity = bronze, entity
        typed_df = rows(
            bronze, entity, *LatestRecordSelector(entity, columns).inputs, "raw_json"
        )
        is_null_id = isnull(entity.key)
        checkpoint = SparseCheckpoint(typed_df.sparkSession, "_idless")
        null_id_columns = {
            "raw_json": when(is_null_id, col("raw_json")),
            "_idless": when(is_null_id, True),
        }
        _, self.has_rows_without_id = checkpoint.store(
            typed_df.withColumns(null_id_columns), bool_or(is_null_id)
        )
        self.rows = checkpoint.all_rows().drop("_idless")
        self._idless = checkpoint.filled_rows()

    def current(self, *columns: str, excluding: DataFrame | None = None) -> DataFrame:
        """Return the latest row per record, omitting the ids in ``excluding``."""
        selector = LatestRecordSelector(self.entity, columns)
        top_rows = selector.leaders(self.rows)
        if excluding is not None:
            top_rows = top_rows.join(
                with_shuffle_hint(excluding), self.entity.key, "left_anti"
            )
        return selector.settle(
            top_rows, self._bronze, SparseCheckpoint(top_rows.sparkSession, "tie")
        )

    def without_id(self) -> DataFrame:
        """Return the null-id rows that ``current`` drops, with their raw payloads."""
        return self._idless.select(self.entity.key, "raw_json", *LINEAGE)

    def authors(self) -> DataFrame:
        return self.rows.select(*AUTHOR_INPUTS).toDF(*USER_COLUMNS)


def current(
    bronze: Bronze, entity: Entity, *columns: str, slot: Slot | None = None
) -> DataFrame:
    """Return the id and ``columns`` of each record from its latest load, even if that load holds an older version.

    The ranking runs eagerly and is checkpointed to ``slot`` or a scratch directory, so the result is cheap to reread.
    """
    selector = LatestRecordSelector(entity, columns)
    return selector.settle(selector.leaders(bronze), bronze, slot)


def split_current_and_missing_id(
    bronze: Bronze, entity: Entity, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``current`` records and the null-id rows in one pass. Each null-id row is ranked as its own group."""
    keys = [entity.key, "_idless"]
    value_columns = [name for name in dict.fromkeys(columns) if name != entity.key]
    row_id = monotonically_increasing_id().alias("copy")
    fallback_key = when(isnull(entity.key), struct("raw_json", *LINEAGE, row_id))

    def parse(subset: Bronze) -> DataFrame:
        return rows(
            subset, entity, *LatestRecordSelector(entity, columns).inputs, "raw_json"
        ).withColumn("_idless", fallback_key)

    top_rows = precedence.leaders(parse(bronze), keys, value_columns)
    checkpoint = SparseCheckpoint(top_rows.sparkSession, "tie", "_idless")
    # Rows with a null id never tie, so the id alone identifies the tied records.
    resolved = precedence.settle(top_rows, [entity.key], bronze, parse, checkpoint)
    null_id_rows = (
        checkpoint.filled_rows()
        .filter(isnull(entity.key))
        .select(entity.key, "_idless.*")
        .drop("copy")
    )
    return resolved.dropna(subset=entity.key).drop("_idless"), null_id_rows


def versions(bronze: Bronze, entity: Entity, *columns: str) -> DataFrame:
    """The id, ``ingestion_timestamp`` and ``columns`` of each record in each load that holds it."""
    selector = LatestRecordSelector(entity, columns, per_load=True)
    return selector.settle(selector.leaders(bronze), bronze)


def records(bronze: Bronze, entity: Entity, strict: bool = False) -> DataFrame:
    """Return an entity's silver view: all published columns plus lineage, for every bronze row.

    With ``strict``, reading a value that cannot be cast raises an error naming its source file.
    """
    parsed = bronze.table(entity.name).withColumn(
        "payload", _parse_payload(entity, entity.published)
    )
    return parsed.select(
        *(_typed_column(entity, name, strict) for name in entity.published), *LINEAGE
    )


def explode_label_ids(issues: DataFrame) -> DataFrame:
    """Return one row per element of ``label_ids``, keeping duplicate and unparseable elements."""
    return issues.select("issue_id", explode("label_ids").alias("label_id"))


def issues_labels(bronze: Bronze) -> DataFrame:
    return explode_label_ids(rows(bronze, ISSUES, "issue_id", "label_ids"))


def authors(bronze: Bronze) -> DataFrame:
    """Extract the author from every issue and comment row."""
    return union_all(
        rows(bronze, entity, *AUTHOR_INPUTS) for entity in (ISSUES, COMMENTS)
    ).toDF(*USER_COLUMNS)


def latest_users(candidates: DataFrame) -> DataFrame:
    """Return the most recently loaded row per user. Unknown authors are grouped into one user with a null id.

    Ties are broken by source file, username, type and admin flag, ascending with nulls last. For incremental updates,
    pass a previous result together with the new candidates.
    """
    if not candidates.isStreaming:
        order_by = [
            desc("ingestion_timestamp"),
            *map(asc_nulls_last, _USER_TIE_BREAKERS),
        ]
        return first_per_group(candidates, ["user_id"], order_by)
    # Streaming does not support ranking windows, so encode the same ordering as a struct and take its minimum.
    sort_key = struct(
        -unix_micros(load_time_to_timestamp("ingestion_timestamp")),
        *(part for name in _USER_TIE_BREAKERS for part in (isnull(name), name)),
        "ingestion_timestamp",
    )
    latest = candidates.groupBy("user_id").agg(F.min(sort_key).alias("best"))
    return latest.select("user_id", "best.*").select(*USER_COLUMNS)


def users(bronze: Bronze) -> DataFrame:
    return latest_users(authors(bronze))


def user_versions(bronze: Bronze) -> DataFrame:
    """Return one row per user and load, excluding null user ids."""
    known_users = authors(bronze).filter(col("user_id").isNotNull())
    return first_per_group(
        known_users,
        ["user_id", "ingestion_timestamp"],
        [*map(asc_nulls_last, _USER_TIE_BREAKERS)],
    )


def views(
    bronze: Bronze, stored_users: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the six silver views by name. Passing an up-to-date user dimension avoids a full scan of bronze."""
    return {
        **{f"silver_{entity.name}": records(bronze, entity) for entity in ENTITIES},
        "silver_issues_labels": issues_labels(bronze),
        "silver_users": users(bronze) if stored_users is None else stored_users,
    }


def publish(name: str, view: DataFrame) -> DataFrame:
    """Register a model as a temporary view for ``spark.sql`` and return it."""
    view.createOrReplaceTempView(name)
    return view


def is_cast_failure(field: Field) -> Column:
    """Return a predicate on ``extracted`` rows that is true if the field is non-null but cannot be cast to its type."""
    raw_value = col(f"payload.{field.path}")
    return raw_value.isNotNull() & field.convert(raw_value).isNull()


def _parse_payload(entity: Entity, columns: Iterable[str]) -> Column:
    fields = (entity.fields[name] for name in columns if name in entity.fields)
    return extract_fields("raw_json", {field.path: field.shape for field in fields})


@lru_cache(maxsize=1024)
def _typed_column(entity: Entity, name: str, strict: bool = False) -> Column:
    """Build the typed expression for a column. Cached because each step in building it is a JVM call."""
    field = entity.fields.get(name)
    if field is None:
        return extract_repository().alias(name) if name == "repository" else col(name)
    raw_value = col(f"payload.{field.path}")
    if field.convert is None:
        return raw_value.alias(name)
    value = field.convert(raw_value)
    if strict:
        message = format_string(
            f"Cannot read %s as {entity.name}.{field.path} in %s",
            raw_value,
            "source_file",
        )
        value = when(is_cast_failure(field), raise_error(message)).otherwise(value)
    return value.alias(name)
