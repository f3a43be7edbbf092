"""Per-warehouse schema evolution for fact tables.

Added columns are registered once, and every job that writes a fact table reads their definitions. Existing rows have
nulls in the new columns until they are reloaded or the fact table is rebuilt.
"""

import re
from dataclasses import replace

from pyspark.sql.functions import lit

from issuemill.models.entities import Entity, Field, flag, integer, number, time
from issuemill.sources.frames import constant_frame
from issuemill.sources.tables import Table
from issuemill.sources.warehouse import Warehouse

FIELD_TYPES = {
    "string": Field,
    "bigint": integer,
    "double": number,
    "boolean": flag,
    "timestamp": time,
}

_PATH = re.compile(r"[^.`]+(\.[^.`]+)*")
# Column names reserved for use by the jobs.
_RESERVED = re.compile(
    r"issue_id|comment_id|raw_json|source_file|ingestion_timestamp|repository|tie|.*_date_key"
)


def add_column(
    warehouse: Warehouse, entity: Entity, name: str, path: str, data_type: str
) -> None:
    """Register a column on the entity's fact table, read from the dotted payload ``path`` starting with the next merge.

    ``data_type`` must be a key of ``FIELD_TYPES``. Registering the same definition again is a no-op, and a conflicting
    definition raises ``ValueError``.
    """
    if not (
        data_type in FIELD_TYPES
        and re.fullmatch("[a-z][a-z0-9_]*", name)
        and _PATH.fullmatch(path)
    ):
        raise ValueError(
            f"A column needs a lower-case name, a dotted path, and a type among {', '.join(FIELD_TYPES)}."
        )
    current_entity = with_added_columns(warehouse, entity)
    field = FIELD_TYPES[data_type](path)
    if current_entity.added.get(name) == field:
        return
    if (
        name in current_entity.published
        or _RESERVED.fullmatch(name)
        or current_entity.fields.get(name, field) != field
    ):
        raise ValueError(
            f"The name {name} is taken among the columns of {entity.name}."
        )
    for existing_field in current_entity.fields.values():
        is_nested = path.startswith(
            f"{existing_field.path}."
        ) or existing_field.path.startswith(f"{path}.")
        if is_nested or (
            path == existing_field.path and field.shape != existing_field.shape
        ):
            raise ValueError(
                f"The path {path} overlaps {existing_field.path}, which is read in another shape."
            )
    definition = {"name": name, "path": path, "data_type": data_type}
    definition_df = constant_frame(
        warehouse.spark,
        *(lit(value).alias(column) for column, value in definition.items()),
    )
    _added_columns_table(warehouse, entity).append(definition_df)


def with_added_columns(warehouse: Warehouse, entity: Entity) -> Entity:
    """Return the entity extended with the columns registered in this warehouse."""
    table = _added_columns_table(warehouse, entity)
    if not table.exists():
        return entity
    return replace(
        entity,
        added={
            name: FIELD_TYPES[data_type](path)
            for name, path, data_type in sorted(table.read().collect())
        },
    )


def _added_columns_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.state(f"columns_added_to_{entity.name}")
