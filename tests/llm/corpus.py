"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two words",
    "twice the same row",
    "twice the same row",
    "  padded\u00a0 and\u2003\n\n spaced \x85 out\u3000 \x1c text \r\n",
    "İstanbul ÄÖÜ ß naïve e\u0301 日本語のテキスト。 😀😀 \x00 ٣٤٥",
    "it's we'll I'D 'quoted' 3.14, x_y|z (a) <|endoftext|> a<|endoftext|><|endoftext|>  <|endoftext",
    "12345 !!! ???",
    "a" * 30_000,
]

# Names the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row rank id hash value start place lane part content words seeds count fingerprint component excerpt pieces"
    " redacted other_columns a.b"
).split()


def generate_text(
    seed: int, word_count: int, syllables: str = "ka lo mi ne su ra ti vo pe du"
) -> str:
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(word_count)
    )


def create_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return make_dataframe(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns to test for name collisions. Each holds its own name as a literal."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)),
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by ``doc_id``, as plain values for one column or as tuples for several."""
    rows = [
        row[1:]
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
