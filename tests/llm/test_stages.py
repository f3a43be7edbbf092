import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from issuemill.llm.stages import run_stages
from tests.comparison import tuples
from tests.llm.corpus import create_documents_df


def with_text(spark, docs, corpus_dir):
    return docs.filter("text is not null")


def in_capitals(spark, docs, corpus_dir):
    return docs.withColumn("text", upper("text"))


def failing(spark, docs, corpus_dir):
    return docs.withColumn("text", raise_error("stopped on purpose").cast("string"))


def test_failed_run_resumes_from_last_completed_stage_and_rejects_changed_input(
    spark, tmp_path
):
    corpus_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    docs_df = create_documents_df(spark, ["a", "a", None], [1, 1, None]).withColumn(
        "commit", lit("own")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    with pytest.raises(PySparkException, match="stopped on purpose"):
        run_stages(
            spark, [("first", with_text), ("second", failing)], corpus_dir, output_dir
        )

    stages = [
        ("first", failing),
        ("second", in_capitals),
        ("third", lambda _, docs, __: docs.filter("text = 'a'")),
    ]
    outputs = run_stages(spark, stages, corpus_dir, output_dir)
    assert [(output.name, output.row_count) for output in outputs] == [
        ("first", 2),
        ("second", 2),
        ("third", 0),
    ]
    assert [tuples(spark.read.parquet(output.path)) for output in outputs[1:]] == [
        [(1, "A", "own")] * 2,
        [],
    ]

    with pytest.raises(ValueError, match="other stages"):
        run_stages(spark, stages[1:], corpus_dir, output_dir)
    docs_df.write.mode("append").parquet(f"{corpus_dir}/documents.parquet")
    with pytest.raises(ValueError, match="other documents"):
        run_stages(spark, stages, corpus_dir, output_dir)
