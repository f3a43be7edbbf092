"""JSON parsing helpers: syntax validation, field extraction and type conversion."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    get_json_object,
    left,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "issuemill_end_of_record"

# Maps the Spark type of a parsed JSON value to its JSON type name.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def is_valid_json(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value."""
    return _has_valid_checksum(_parse_with_checksum(text), text)


def parse_json_strict(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one well-formed JSON value."""
    validated = F.filter(
        array(_parse_with_checksum(text)),
        lambda parsed: _has_valid_checksum(parsed, text),
    )
    return variant_get(get(validated, 0), "$[0]", "variant")


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: string, number, boolean, object, array or null. A missing value gives SQL NULL."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    outer_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return try_element_at(type_map, outer_type)


def extract_fields(text: Column | str, field_types: Mapping[str, str]) -> Column:
    """Extract the given fields into a struct in one pass, returning null unless ``text`` is exactly one JSON object.

    ``field_types`` maps a path such as ``title`` or ``user.id`` to a type whose leaves are strings. Any JSON value can
    be read as a string, so a type mismatch in one field never affects the others. Spark ignores trailing content after
    the first value, so the text is wrapped in an object with a final sentinel field that the parser must reach.
    """
    wrapped = concat(lit('{"record":'), text, lit(f',"{_END_SENTINEL}":true}}'))
    parsed = from_json(
        wrapped,
        f"record {_build_struct_ddl(field_types)}, {_END_SENTINEL} boolean",
        _STRICT_JSON_OPTIONS,
    )
    return get(F.filter(array(parsed), lambda wrapper: wrapper[_END_SENTINEL]), 0)[
        "record"
    ]


def to_id(text: Column) -> Column:
    """Return the ID unchanged, or null if it is a JSON object or array."""
    return when(~left(text, lit(1)).isin("{", "["), text)


def to_number(text: Column) -> Column:
    return text.try_cast("double")


def to_integer(text: Column) -> Column:
    return text.try_cast("bigint")


def to_flag(text: Column) -> Column:
    return when(text.isin("true", "false"), text == "true")


def to_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. The pattern stops Spark reading a bare number as a year or a bare time as today."""
    return when(text.like("____-__-__%"), text.try_cast("timestamp"))


def element_ids(elements: Column) -> Column:
    """Extract the ``id`` of each element of a JSON array, or null where it is missing."""
    return transform(
        transform(elements, lambda element: get_json_object(element, "$.id")), to_id
    )


def _build_struct_ddl(field_types: Mapping[str, str]) -> str:
    nested_types: dict[str, dict[str, str]] = {}
    for path, data_type in field_types.items():
        name, _, subpath = path.partition(".")
        nested_types.setdefault(name, {})[subpath] = data_type
    fields = (
        f"`{name}` {children.get('') or _build_struct_ddl(children)}"
        for name, children in nested_types.items()
    )
    return f"struct<{', '.join(fields)}>"


def _parse_with_checksum(text: Column | str) -> Column:
    """Parse ``text`` as the first element of a JSON array, with its hash appended as a checksum.

    Spark's parser ignores trailing content after the first value, so two concatenated records would otherwise pass.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def _has_valid_checksum(parsed: Column, text: Column | str) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))
