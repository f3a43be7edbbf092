import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from issuemill.llm import bloom
from tests.builders import make_dataframe
from tests.comparison import tuples


@pytest.mark.parametrize("sieve_words, most_doubtful", [(1 << 22, 1500), (2, 20_000)])
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, sieve_words, most_doubtful
):
    monkeypatch.setattr(bloom, "MAX_SIEVE_WORDS", sieve_words)
    df = spark.range(20_000).toDF("key")
    negatives, candidates = (
        [key for key, in tuples(split_df)]
        for split_df in bloom.split_by_bloom_filter(df, df.filter("key < 1000"), 1000)
    )
    assert sorted(negatives + candidates) == list(range(20_000))
    assert min(negatives, default=1000) >= 1000 and len(candidates) <= most_doubtful


def test_split_handles_null_keys_conflicting_columns_and_empty_filter(spark):
    df = make_dataframe(
        spark,
        [(None, 1, 2), ("a", 3, 4), ("a", 3, 4)],
        "key string, hash int, bits int",
    )
    assert list(
        map(tuples, bloom.split_by_bloom_filter(df, df.filter("key is null"), 1))
    ) == [[("a", 3, 4)] * 2, [(None, 1, 2)]]
    assert list(map(tuples, bloom.split_by_bloom_filter(df, df.limit(0), 0))) == [
        tuples(df),
        [],
    ]


def test_collected_filter_matches_inserted_hashes_with_few_false_positives(spark):
    df = spark.range(5000).withColumn("hash", xxhash64("id"))
    filter_words = bloom.collect_filter(df.filter("id < 100"), col("hash"), 256)
    matches = bloom.probe_filter(
        filter_words, np.array([row.hash for row in df.orderBy("id").collect()])
    ).tolist()
    assert matches[:100] == list(range(100)) and len(matches) < 120
