"""Encode conversation turns as token sequences with loss masks, and decode the sequences for verification."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issuemill.llm.chat_template import ChatTemplate
from issuemill.llm.frames import with_computed_columns, sanitize_text
from issuemill.llm.ragged import to_list_array, lengths_to_offsets
from issuemill.operators.combine import lookup_join
from issuemill.sources.scratch import materialize, materialize_with_metrics

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 1024
) -> DataFrame:
    """Encode ``conv_id``, ``turn``, ``role`` and ``text`` rows as per-conversation ``input_ids`` and ``loss_mask``.

    Turns are sorted by ``turn`` (nulls last), then role and text. Duplicate rows are preserved. A null role or text is
    treated as empty, null ids form one conversation, and other columns are ignored.

    Each chunk of ``turns_per_part`` consecutive turns forms a ``part``, regardless of turn numbering. Each part is a
    separate sequence and row, so a large conversation is distributed across tasks. ``whole`` flags single-part
    conversations (part 0 only), and ``first_turn`` is the sequence's first turn number.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs a turn.")
    turn_number = col("turn").cast("long")
    message_columns = (sanitize_text(name).alias(name) for name in ("role", "text"))
    content = struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        *message_columns,
    )
    keyed_turns = turns.select(struct("conv_id").alias("key"), content.alias("content"))
    parts = _group_turns_into_parts(keyed_turns, turns_per_part).withColumn(
        "first_turn", col("turns")[0]["turn"]
    )

    def encode_batch(sequences: pa.Array) -> list[pa.Array]:
        roles, texts = (
            sequences.flatten().field(name).to_pylist() for name in ("role", "text")
        )
        ids, mask, offsets = template.assemble(
            roles, texts, lengths_to_offsets(sequences.value_lengths().to_numpy())
        )
        return [to_list_array(ids, offsets), to_list_array(mask, offsets)]

    return with_computed_columns(
        parts,
        col("turns"),
        encode_batch,
        "input_ids array<int>, loss_mask array<boolean>",
    ).drop("turns")


def decode_sequences(sequences: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``turns``, ``loss_text`` and ``rendered``, decoded using only the token ids and loss mask."""

    def decode_sequence(sequence: pa.StructScalar) -> tuple:
        ids, mask = (
            sequence[name].values.to_numpy(zero_copy_only=False)
            for name in ("input_ids", "loss_mask")
        )
        return template.turns(ids), template.text_under(ids, mask), template.render(ids)

    schema = "turns array<struct<role: string, text: string>>, loss_text string, rendered string"
    return with_computed_columns(
        sequences,
        struct("input_ids", "loss_mask"),
        lambda batch: list(zip(*map(decode_sequence, batch))),
        schema,
    )


def compute_conversation_digests(
    sequences: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Decode each conversation and compute counts and SHA-256 digests for reconciliation against the source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, and ``loss_sha256`` the text selected by
    the loss mask. Single-part conversations are hashed before the shuffle; multi-part ones incrementally after it.
    """

    def hash_if_single_part(text: Column) -> Column:
        return when(col("whole"), sha2(text, 256)).otherwise(text)

    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = decode_sequences(sequences, template).select(
        "conv_id",
        "part",
        "whole",
        size("turns").alias("n_turns"),
        hash_if_single_part(array_join(serialized_turns, "")).alias("turns_sha256"),
        length("loss_text").alias("loss_chars"),
        hash_if_single_part(col("loss_text")).alias("loss_sha256"),
        length("rendered").alias("formatted_chars"),
        size("input_ids").alias("n_tokens"),
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _aggregate_parts(conversation_parts)
            for _, conversation_parts in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(aggregate_partition, schema)
    )


def _group_turns_into_parts(keyed_turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turn ``content`` by conversation ``key`` into parts, each with an ordered ``turns`` array.

    Single-part conversations skip ranking because all their turns belong to part 0.
    """
    turn_counts = keyed_turns.groupBy("key").count()
    long_conversations, long_count = materialize_with_metrics(
        turn_counts.where(col("count") > turns_per_part), count("*")
    )
    flagged_turns = lookup_join(
        keyed_turns,
        long_conversations if long_count else long_conversations.limit(0),
        "key",
    )
    single_parts = (
        flagged_turns.where("count is null")
        .groupBy("key.conv_id")
        .agg(sort_array(collect_list("content")).alias("turns"))
        .select(
            "conv_id",
            lit(0).cast("long").alias("part"),
            "turns",
            lit(True).alias("whole"),
        )
    )
    if not long_count:
        return single_parts
    split_parts = _split_ranked_turns(
        _rank_turns(flagged_turns.where("count is not null")), turns_per_part
    )
    return single_parts.unionByName(split_parts.withColumn("whole", lit(False)))


def _rank_turns(keyed_turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its count (``copies``) and its first copy's 0-based ``rank`` in the conversation.

    To avoid one task per conversation, ranks are computed per range partition and offset by preceding partition counts.
    """
    distinct_turns = keyed_turns.groupBy("key", "content").agg(
        count("*").alias("copies")
    )
    # Range boundaries are sampled, so materialize to ensure both counts see the same partitioning.
    partitioned_turns = materialize(
        distinct_turns.repartitionByRange("key", "content").withColumn(
            "range", spark_partition_id()
        )
    )

    def count_preceding_turns(order_column: str, *partition_columns: str) -> Column:
        return F.sum("copies").over(
            Window.partitionBy(*partition_columns).orderBy(order_column)
        ) - col("copies")

    partition_counts = partitioned_turns.groupBy("key", "range").agg(
        F.sum("copies").alias("copies")
    )
    offsets = partition_counts.select(
        "key", "range", count_preceding_turns("range", "key").alias("offset")
    )
    local_ranks = partitioned_turns.withColumn(
        "rank", count_preceding_turns("content", "key", "range")
    )
    return local_ranks.join(offsets, ["key", "range"]).withColumn(
        "rank", col("rank") + col("offset")
    )


def _split_ranked_turns(ranked_turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect ``turns`` into parts of consecutive ranks. Duplicates of one turn may span multiple parts."""
    start = col("rank")
    stop = col("rank") + col("copies")
    part = col("part")
    spanned_parts = F.sequence(
        floor(start / turns_per_part), floor((stop - 1) / turns_per_part)
    )
    copies_in_part = least(stop, (part + 1) * turns_per_part) - greatest(
        start, part * turns_per_part
    )
    sorted_turns = sort_array(
        collect_list(struct("content", copies_in_part.cast("int").alias("copies")))
    )
    turns = flatten(
        transform(
            sorted_turns, lambda turn: array_repeat(turn["content"], turn["copies"])
        )
    )
    return (
        ranked_turns.withColumn("part", explode(spanned_parts))
        .groupBy("key.conv_id", "part")
        .agg(turns.alias("turns"))
    )


def _aggregate_parts(parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(_SUM_COLUMNS, 0)
    digests = {"turns_sha256": sha256(), "loss_sha256": sha256()}
    for part in parts:
        if part["whole"]:
            return part
        for name in totals:
            totals[name] += part[name]
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return (
        part | totals | {name: digest.hexdigest() for name, digest in digests.items()}
    )
