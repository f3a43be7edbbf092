"""Queries that apply each operator to a full corpus table and return results compact enough to store and compare."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from issuemill.llm.decontamination import find_contamination
from issuemill.llm.html_extraction import extract_main_text, fit_token_weights
from issuemill.llm.language import fit_language_model, identify_language
from issuemill.llm.packing import pack_documents
from issuemill.llm.pii import find_pii, fit_pii_detector
from issuemill.llm.pii_examples import generate_synthetic_examples
from issuemill.llm.repetition import evaluate_quality
from issuemill.llm.sharding import assign_shards, compute_shard_id
from issuemill.llm.simhash import near_duplicate_groups
from issuemill.llm.token_counts import count_tokens
from issuemill.llm.vocabulary import Vocabulary
from issuemill.session import configure

END_OF_DOCUMENT_ID = 2


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``conversations`` or ``benchmark``."""
    return configure(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of them and marking the rest ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = corpus_table(spark, sf_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "lang", "text"
    )
    model = fit_language_model(documents.filter("not held_out"))
    return identify_language(documents, model).drop("lang", "text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages with article markup."""
    pages = corpus_table(spark, sf_dir, "pages")
    extracted_df = extract_main_text(pages, fit_token_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a training sequence of at most 1024 tokens."""
    documents = corpus_table(spark, sf_dir, "documents")
    return pack_documents(
        documents, Vocabulary(tokenizer_path), END_OF_DOCUMENT_ID, with_ids=False
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality filter."""
    return evaluate_quality(
        corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the PII ``spans`` in each document, with counts and a SHA-256 digest of the findings marked ``certain``."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(certain_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_findings = F.filter("pii", lambda finding: finding["certain"])
    return find_pii(
        corpus_table(spark, sf_dir, "documents"),
        fit_pii_detector(generate_synthetic_examples(spark)),
    ).select(
        "doc_id",
        *map(count_findings, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_findings), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking fingerprints within a Hamming distance of three."""
    groups_df = near_duplicate_groups(corpus_table(spark, sf_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_shards(
    spark: SparkSession, sf_dir: str, shard_count: int = 16
) -> DataFrame:
    """Assign each document a shard and slot by id, and also report its shard with ``shard_count + 1`` shards."""
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    manifest_df = corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(manifest_df, shard_count).withColumn(
        "grown_shard", compute_shard_id(col("doc_id"), shard_count + 1)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the item with the highest coverage."""
    return find_contamination(
        corpus_table(spark, sf_dir, "documents"),
        corpus_table(spark, sf_dir, "benchmark"),
    )


def document_token_counts(
    spark: SparkSession,
    sf_dir: str,
    token_limit: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed ``token_limit``."""
    token_counts_df = count_tokens(
        corpus_table(spark, sf_dir, "documents"), Vocabulary(tokenizer_path)
    )
    n_bytes = (
        coalesce(octet_length(col("text").cast("string")), lit(0))
        .cast("long")
        .alias("n_bytes")
    )
    return token_counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > token_limit).alias("over_limit"),
    )
