"""Helpers for starting streaming queries that write to warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from issuemill.models.silver import LatestRecordSelector
from issuemill.sources.bronze import BronzeStream
from issuemill.sources.scratch import Slot, staged
from issuemill.sources.warehouse import Warehouse

# Receives a micro-batch and its label, an idempotency key that is unchanged when the batch is replayed on restart.
Sink = Callable[[DataFrame, str], None]


def start(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    sink: Sink,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's new and changed rows to ``sink``.

    The query is checkpointed in the warehouse under ``stream_name`` and resumes from there on restart.
    ``every`` is the trigger interval, such as ``"1 minute"``. If None, the query processes available data and stops.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.progress(stream_name))
        .foreachBatch(
            lambda batch_df, batch_id: sink(batch_df, f"{stream_name}.{batch_id}")
        )
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_latest(
    warehouse: Warehouse,
    stream_name: str,
    bronze: BronzeStream,
    selector: LatestRecordSelector,
    sink: Sink,
    every: str | None,
) -> StreamingQuery:
    """Start a query that materializes the latest record for each key in a micro-batch and passes them to ``sink``.

    The state store holds the latest record's selected columns but not its payload. Ties are resolved with a batch read
    of bronze.
    """
    checkpoint = Slot(warehouse.spark)

    def write_latest_records(batch_df: DataFrame, label: str) -> None:
        sink(selector.settle(batch_df, bronze.at_rest, checkpoint), label)

    return start(
        warehouse, stream_name, selector.leaders(bronze), write_latest_records, every
    )


def with_materialized_batch(warehouse: Warehouse, sink: Sink) -> Sink:
    """Wrap ``sink`` to materialize each micro-batch first, for sinks that read it several times or not at all.

    This updates the streaming state exactly once per batch. The materialized DataFrame also uses the warehouse's
    session, so its joins benefit from adaptive query execution (AQE), which Spark disables in the streaming session.
    """

    def materialize_and_write(batch_df: DataFrame, label: str) -> None:
        with staged(warehouse.spark, batch_df) as staged_df:
            sink(staged_df, label)

    return materialize_and_write


def deduplicate_events(
    events: DataFrame, dedup_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate each micro-batch, adding ``aggregates`` over all deliveries and ``is_new`` for first-seen events.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial aggregation removes them
    before the shuffle. An event is new if all its deliveries have the same batch timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    deliveries = events.withColumn("batch_time", current_timestamp())
    return deliveries.groupBy(*dedup_keys).agg(is_new.alias("is_new"), *aggregates)
