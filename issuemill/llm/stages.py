"""Checkpointed corpus pipeline. An interrupted run resumes after its last completed stage."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from issuemill.llm.queries import corpus_table
from issuemill.sources.commits import committing, read_latest_state
from issuemill.sources.files import Folder
from issuemill.sources.frames import write_with_metrics

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageOutput(NamedTuple):
    """The committed output of a stage. ``path`` is a plain Parquet directory."""

    name: str
    path: str
    row_count: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageOutput]:
    """Run the corpus documents through ``stages``, writing each stage's output to ``output_dir/<name>``.

    Output is committed only when complete, and stages with committed output are skipped. Raises ``ValueError`` if
    existing output has a different lineage (stage names, source path or source size). Other changes are not detected
    and require a new ``output_dir``. Existing output is never overwritten.
    """
    source = Folder(spark, f"{corpus_dir}/documents.parquet")
    df = corpus_table(spark, corpus_dir, "documents")
    lineage = [source.uri, source.size()]
    outputs = []
    for name, stage in stages:
        folder = Folder(spark, f"{output_dir}/{name}")
        lineage = [*lineage, name]
        if not read_latest_state(folder).live:
            with committing(folder, "replace") as pending_commit:
                (row_count,) = write_with_metrics(
                    stage(spark, df, corpus_dir), pending_commit.folder.uri, count("*")
                )
                pending_commit.notes = {"lineage": lineage, "row_count": row_count}
        state = read_latest_state(folder)
        if state.notes.get("lineage") != lineage:
            raise ValueError(
                f"{folder.uri} was made from other documents or by other stages. Choose a new folder."
            )
        outputs.append(
            StageOutput(
                name, folder.child(state.live[0].folder_name), state.notes["row_count"]
            )
        )
        log.info("%s: %s holds %d rows", *outputs[-1])
        df = spark.read.parquet(outputs[-1].path)
    return outputs
