"""Audits of landed lines and raw payloads. Each reports data quality problems and their source file or load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    map_entries,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from issuemill.functions.payload import json_type, to_id
from issuemill.models import silver
from issuemill.models.entities import Entity
from issuemill.operators.combine import lookup_join
from issuemill.sources.bronze import Bronze
from issuemill.sources.landing import invalid_line_reason
from issuemill.sources.scratch import materialize


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the archived lines that a load would skip, reject or repair, with the reason in ``finding``."""
    encoding_finding = when(
        ~is_valid_utf8(col("line_bytes").cast("string")), "repaired"
    )
    return (
        lines.withColumn("line_text", make_valid_utf8(col("line_bytes").cast("string")))
        .withColumn(
            "finding", coalesce(invalid_line_reason(col("line_text")), encoding_finding)
        )
        .filter(col("finding").isNotNull())
        .select("source_file", "modified_at", "line_no", "finding", "line_text")
    )


def find_cast_failures(bronze: Bronze, entity: Entity) -> DataFrame:
    """Return one row per numeric, boolean or timestamp value that would fail to cast in the strict silver view."""
    typed_fields = {
        name: field
        for name, field in entity.published.items()
        if field.convert not in (None, to_id)
    }
    findings = (
        struct(
            lit(field.path).alias("field_name"),
            when(silver.is_cast_failure(field), col(f"payload.{field.path}")).alias(
                "raw_value"
            ),
        )
        for field in typed_fields.values()
    )
    return (
        silver.extracted(bronze, entity, entity.key, *typed_fields)
        .select(
            lit(entity.name).alias("entity"),
            to_id(col("payload.id")).alias("record_id"),
            inline(array(*findings)),
            *silver.LINEAGE,
        )
        .filter(col("raw_value").isNotNull())
    )


def find_duplicate_ids(bronze: Bronze, entity: Entity) -> DataFrame:
    """Return the ids that occur more than once. ``most_in_one_load`` is 1 if duplicates only occur across loads."""
    return (
        silver.rows(bronze, entity, entity.key, "ingestion_timestamp")
        .filter(col(entity.key).isNotNull())
        .groupBy(entity.key, "ingestion_timestamp")
        .count()
        .groupBy(col(entity.key).alias("key_value"))
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("load_count"),
            F.max("count").alias("most_in_one_load"),
        )
        .filter(col("occurrences") > 1)
        .select(lit(f"silver_{entity.name}").alias("model"), "*")
    )


def count_missing_ids(bronze: Bronze, entity: Entity) -> DataFrame:
    """Count null record ids per file and load, and null author ids for entities that have an author."""
    paths = {
        name: entity.fields[name].path
        for name in (entity.key, "user_id")
        if name in entity.fields
    }
    null_counts = (
        struct(lit(path).alias("field_name"), count_if(isnull(name)).alias("null_rows"))
        for name, path in paths.items()
    )
    return (
        silver.rows(bronze, entity, *paths, *silver.LINEAGE)
        .groupBy(*silver.LINEAGE)
        .agg(array(*null_counts).alias("fields"), count("*").alias("total_rows"))
        .select("*", inline("fields"))
        .filter(col("null_rows") > 0)
        .select(
            lit(entity.name).alias("entity"),
            "field_name",
            *silver.LINEAGE,
            "null_rows",
            "total_rows",
        )
    )


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Count the top-level fields of bronze rows by ``entity``, load and JSON type, and flag first appearances.

    A null sentinel entry is appended to every object, so its count gives the total number of objects in the load.
    """
    field_map = try_variant_get(try_parse_json("raw_json"), "$", "map<string, variant>")
    load_keys = ["entity", "ingestion_timestamp"]
    counts = materialize(
        payloads.select(
            *load_keys, inline(array_append(map_entries(field_map), lit(None)))
        )
        .groupBy(
            *load_keys,
            col("key").alias("field_name"),
            json_type("value").alias("json_type"),
        )
        .agg(count("*").alias("row_count"))
    )
    is_total = col("field_name").isNull()
    totals = counts.filter(is_total).select(
        *load_keys, col("row_count").alias("objects")
    )
    first_load = F.min("ingestion_timestamp").over(
        Window.partitionBy("entity", "field_name", "json_type")
    )
    return lookup_join(counts.filter(~is_total), totals, load_keys).select(
        *counts.columns,
        (col("row_count") / col("objects")).alias("share"),
        (col("ingestion_timestamp") == first_load).alias("is_new"),
    )
