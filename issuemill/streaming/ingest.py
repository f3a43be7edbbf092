"""Streaming ingestion from the landing zone into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    make_valid_utf8,
)
from pyspark.sql.streaming import StreamingQuery

from issuemill.functions.text import extract_entity
from issuemill.models import silver
from issuemill.models.entities import ENTITIES
from issuemill.operators.combine import union_all
from issuemill.sources.bronze import BronzeStore
from issuemill.sources.landing import is_entity_file
from issuemill.sources.warehouse import Warehouse
from issuemill.streaming import runner


def start_ingest(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each line to its entity's table or the rejects, using the file modification time as the ingestion time.

    Each micro-batch is a single commit keyed by the batch label, so replays write no duplicates.
    """
    decoded_lines = lines.filter(is_entity_file(col("source_file"))).select(
        make_valid_utf8(col("line_bytes").cast("string")).alias("line"),
        col("modified_at").alias("ingestion_timestamp"),
        "source_file",
    )
    return runner.start(
        warehouse, "bronze_ingest", decoded_lines, warehouse.bronze.append, every
    )


def loaded_versions(bronze: BronzeStore) -> DataFrame:
    """Count the loaded rows, distinct IDs and rejected lines in bronze for each file version."""
    loaded_dfs = (
        silver.rows(bronze, entity, entity.key, *silver.LINEAGE).withColumnRenamed(
            entity.key, "record_id"
        )
        for entity in ENTITIES
    )
    rejected_df = bronze.rejects().select(*silver.LINEAGE, lit(True).alias("rejected"))
    return (
        union_all([*loaded_dfs, rejected_df])
        .groupBy("source_file", col("ingestion_timestamp").alias("modified_at"))
        .agg(
            extract_entity().alias("entity"),
            count_if(isnull("rejected")).alias("rows_loaded"),
            count_distinct("record_id").alias("distinct_ids"),
            count("rejected").alias("rows_rejected"),
        )
    )
