"""A compacted copy of bronze for low-cost long-term retention. Bronze itself is not modified.

Every full extract duplicates unchanged records. The copy stores each payload once per run of consecutive loads of its
source file. Joining it with each file's load history reconstructs the distinct rows of bronze.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sha2,
    unhex,
)

from issuemill.operators.combine import lookup_join
from issuemill.sources.bronze import Bronze
from issuemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOAD_KEYS = ["source_file", "ingestion_timestamp"]
_OCCURRENCE_KEYS = [*_LOAD_KEYS, "digest"]


def compact(warehouse: Warehouse, bronze: Bronze, entity: str) -> DataFrame:
    """Write an entity's compacted table and the numbered loads of each source file, and return the compacted table.

    Ranges of consecutive loads are computed on SHA-256 digests, with at most one row per load in each window partition.
    Payloads are shuffled once, by digest, and joined to the ranges they start, so a large file is spread across tasks.
    """
    df = bronze.table(entity).withColumn(
        "digest", coalesce(unhex(sha2("raw_json", 256)), lit(b""))
    )
    load_no = row_number().over(
        Window.partitionBy("source_file").orderBy("ingestion_timestamp")
    )
    loads = warehouse.archive(f"{entity}_loads").replace(
        df.select(*_LOAD_KEYS).distinct().withColumn("load_no", load_no)
    )

    # Gaps and islands: the load number minus the payload's row number is constant across consecutive loads.
    missed_loads = col("load_no") - row_number().over(
        Window.partitionBy("source_file", "digest").orderBy("load_no")
    )
    load_ranges = (
        lookup_join(df.groupBy(*_OCCURRENCE_KEYS).count(), loads, _LOAD_KEYS, "inner")
        .withColumn("missed_loads", missed_loads)
        .groupBy("source_file", "digest", "missed_loads")
        .agg(
            F.min("ingestion_timestamp").alias("first_loaded_at"),
            F.max("ingestion_timestamp").alias("last_loaded_at"),
            F.sum("count").alias("copies"),
        )
        .withColumn("ingestion_timestamp", col("first_loaded_at"))
    )
    compacted = df.dropDuplicates(_OCCURRENCE_KEYS).join(load_ranges, _OCCURRENCE_KEYS)
    columns = ("source_file", "raw_json", "first_loaded_at", "last_loaded_at", "copies")
    return warehouse.archive(entity).replace(compacted.select(*columns))


def report_savings(warehouse: Warehouse, compacted: DataFrame) -> None:
    """Log and store the row counts before and after compaction for each non-empty ``entity``."""
    counts = compacted.groupBy("entity").agg(
        F.sum("copies").alias("rows_before"), count("*").alias("rows_after")
    )
    for row in warehouse.audit("bronze_compaction").replace(counts).collect():
        log.info("Compacted %s from %d to %d rows", *row)


def expand_compacted_bronze(warehouse: Warehouse) -> Bronze:
    """Reconstruct the distinct rows of bronze as of the last compaction."""

    def read_table(entity: str) -> DataFrame:
        loads = warehouse.archive(f"{entity}_loads").read()
        load_times = loads.groupBy("source_file").agg(
            collect_list("ingestion_timestamp").alias("times")
        )
        times_in_range = F.filter(
            "times",
            lambda ts: ts.between(col("first_loaded_at"), col("last_loaded_at")),
        )
        load_ranges = lookup_join(
            warehouse.archive(entity).read(), load_times, "source_file", "inner"
        )
        return load_ranges.withColumn("ingestion_timestamp", explode(times_in_range))

    return Bronze(read_table)
