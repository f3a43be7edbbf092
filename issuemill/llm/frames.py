"""Helpers for applying vectorized Arrow functions to a DataFrame column in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A Python worker's working memory is a small multiple of this, or of the largest single value.
SLICE_BYTES = 3 << 20

# Spark's 64 MB default fills the worker's socket buffers in both directions at once, which stalls on some kernels.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a compact join key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        col(id_column).alias("id"),
        xxhash64(col(text_column).cast("string")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to non-empty slices of ``input_column``.

    ``compute`` must return the columns in schema order. Only ``input_column`` leaves the JVM, and there is no shuffle.
    ``compute`` is broadcast, so its size must be bounded. Each Python worker deserializes it once, so any state it
    caches is reused across that worker's tasks.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        {"packed": cloudpickle.dumps(compute)}
    )

    def compute_batch(values: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "compute" not in state:
            state["compute"] = cloudpickle.loads(state["packed"])
        results = [
            _as_struct(state["compute"](batch_slice), fields)
            for batch_slice in _iter_slices(values)
        ]
        return pa.concat_arrays(results or [pa.array([], pa.struct(fields))])

    output_names = {unique_column_name(df, name): name for name in result_type.names}
    # Wrap the UDF in a generator so that filter pushdown cannot make Spark evaluate it twice.
    results = inline(array(arrow_udf(compute_batch, result_type)(input_column))).alias(
        *output_names
    )
    collisions = {
        temp_name: name for temp_name, name in output_names.items() if temp_name != name
    }
    return (
        df.select("*", results)
        .drop(*collisions.values())
        .withColumnsRenamed(collisions)
    )


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def _as_struct(columns: Sequence, fields: list[pa.Field]) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=fields)
