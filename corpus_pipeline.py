"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve their input columns, including extra ones. Every stage returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from issuemill.llm.decontamination import drop_contaminated
from issuemill.llm.packing import assemble_sequences, pack_documents
from issuemill.llm.pii import fit_pii_detector, redact_pii
from issuemill.llm.pii_examples import generate_synthetic_examples
from issuemill.llm.queries import END_OF_DOCUMENT_ID, corpus_table
from issuemill.llm.repetition import drop_low_quality
from issuemill.llm.simhash import SimHash, drop_near_duplicates
from issuemill.llm.stages import StageOutput, run_stages
from issuemill.llm.vocabulary import Vocabulary
from issuemill.session import configure, session_builder
from issuemill.sources.scratch import Slot


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents. Duplicate rows are either all kept or all dropped."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents with no words form a single cluster.
    """
    configure(spark)
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_pii(docs, fit_pii_detector(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in the packed sequences.

    Null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, Vocabulary(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written under ``spark.checkpoint.dir`` and reread."""
    df = corpus_table(spark, sf_dir, "documents")
    checkpoint = Slot(spark)
    for _, stage in STAGES:
        (df,) = checkpoint.store(stage(spark, df, sf_dir))
    return df


def write_training_data(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> list[StageOutput]:
    """Write each stage's output, then one row of token ids per sequence. Rerun to resume an interrupted job."""
    assembly_stage = (
        "training_sequences",
        lambda spark, chunks, corpus_dir: assemble_sequences(chunks),
    )
    return run_stages(spark, [*STAGES, assembly_stage], corpus_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=write_training_data.__doc__)
    parser.add_argument(
        "corpus_dir",
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder, or that of a stopped run")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("issuemill").setLevel(logging.INFO)
    write_training_data(
        session_builder().getOrCreate(), args.corpus_dir, args.output_dir
    )


if __name__ == "__main__":
    main()
