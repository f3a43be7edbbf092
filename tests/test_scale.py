"""Tests for the physical plan properties that jobs rely on to handle large tables and skewed keys."""

from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, sha1, spark_partition_id, when

from issuemill.analytics import discussions
from issuemill.models import facts, lifecycle, precedence, silver
from issuemill.models.entities import COMMENTS, ISSUES, LABELS
from issuemill.quality import checks, star_schema
from issuemill.session import defaulting
from issuemill.sources.dataset import Dataset
from tests.builders import make_bronze, day, make_dataframe, issue, loaded
from tests.comparison import assert_matches_statement, tuples


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def bronze(spark, messy_dir):
    return Dataset(spark, messy_dir).bronze


@pytest.fixture
def tied_bronze(spark):
    """Build bronze data with tied records: issue 1 in load 1, issue 2 in load 2, issue 3 only in a superseded load."""
    loads = {
        1: [(1, "a"), (1, "b"), (2, "z"), (3, "x"), (3, "y")],
        2: [(2, "d"), (2, "c"), (2, "d"), (3, "e")],
    }
    rows = [
        row
        for load in loads
        for number, title in loads[load]
        for row in loaded(load, issue(number, title=title))
    ]
    return make_bronze(spark, issues=rows)


def test_payload_is_parsed_once_with_pruned_schema(bronze, plan_of):
    plan = plan_of(
        silver.rows(bronze, ISSUES, "state", "closed_at").where(
            "state = 'open' and closed_at is null"
        )
    )
    assert plan.count("from_json") == 1
    assert "body" not in plan


def test_deduplication_preaggregates_and_drops_payloads_before_single_shuffle(
    bronze, plan_of
):
    _, map_side_plan = plan_of(
        silver.LatestRecordSelector(COMMENTS, ["issue_url"]).leaders(bronze)
    ).split("Exchange")
    assert "partial_max" in map_side_plan
    assert "raw_json" not in map_side_plan.split("Generate")[0]


def test_tie_break_broadcasts_hashes_instead_of_ids_or_file_names(
    tied_bronze, written_plans
):
    current_df = silver.current(tied_bronze, ISSUES, "title")
    broadcasts = [
        line for line in written_plans().splitlines() if "BroadcastExchange" in line
    ]
    assert broadcasts
    assert not [line for line in broadcasts if "string" in line]
    assert tuples(current_df) == [("1", "b"), ("2", "d"), ("3", "e")]


def test_ties_above_threshold_skip_broadcast_and_deduplicate_before_shuffle(
    tied_bronze, written_plans, monkeypatch
):
    monkeypatch.setattr(precedence, "MOST_BROADCAST_TIES", 1)
    current_df = silver.current(tied_bronze, ISSUES, "title")
    plan = written_plans().split("== Physical Plan ==")[-1]
    assert "Broadcast" not in plan
    assert "WindowGroupLimit" in plan.split("Generate")[0].split("Exchange")[-1]
    assert tuples(current_df) == [("1", "b"), ("2", "d"), ("3", "e")]


def test_lifecycle_plan_has_no_python_udf_broadcast_cross_join_or_single_partition(
    bronze, plan_of
):
    inputs = (
        (ISSUES, lifecycle.ISSUE_INPUTS),
        (COMMENTS, lifecycle.COMMENT_INPUTS),
        (LABELS, lifecycle.LABEL_INPUTS),
    )
    input_dfs = (silver.current(bronze, entity, *columns) for entity, columns in inputs)
    plan = plan_of(lifecycle.build_lifecycle_from_records(*input_dfs))
    assert not [
        keyword
        for keyword in ("Python", "Broadcast", "Cartesian", "SinglePartition")
        if keyword in plan
    ]


def test_incremental_read_prunes_earlier_loads(spark, warehouse, plan_of):
    rows = [("{}", day(load_day), "raw/issues/a/f.json") for load_day in (1, 2)]
    schema = "line string, ingestion_timestamp timestamp_ntz, source_file string"
    warehouse.bronze.append(make_dataframe(spark, rows, schema), "two.days")
    plan = plan_of(
        silver.LatestRecordSelector(ISSUES, ["title"]).leaders(
            warehouse.bronze.loaded_after(day(2))
        )
    )
    partition_filters, pushed_filters = plan.split("PartitionFilters")[1].split(
        "PushedFilters"
    )
    assert ">= 2025-01-02" in partition_filters
    assert "GreaterThanOrEqual(ingestion_timestamp" in pushed_filters


def test_bronze_write_partitions_by_load_date_without_sorting(
    spark, warehouse, tmp_path
):
    rows = [*loaded(2, "a"), *loaded(1, "b"), *loaded(2, "c")]
    warehouse.bronze.copy_from(make_bronze(spark, issues=rows), "two.days")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan
    assert "Sort" not in plan
    assert tuples(warehouse.bronze.table("issues")) == rows
    assert {path.name for path in tmp_path.rglob("load_date=*")} == {
        "load_date=2025-01-01",
        "load_date=2025-01-02",
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_concurrent_writers_conf_stays_set_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_context:
        first_context.enter_context(defaulting(spark, conf_key, "64"))
        with defaulting(spark, conf_key, "64"):
            first_context.close()
            assert spark.conf.get(conf_key, None) == "64"
    assert spark.conf.get(conf_key, None) is None


def test_unique_check_on_large_shuffled_input_uses_multiple_tasks(
    spark, warehouse, set_conf, monkeypatch
):
    set_conf({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    keys_df = (
        spark.range(1_000_000)
        .select(md5(col("id").cast("string")).alias("key"))
        .repartition("key")
    )
    metrics = Observation()
    observed_df = keys_df.withColumn("task", spark_partition_id()).observe(
        metrics, F.max("task").alias("last_task")
    )
    monkeypatch.setattr(
        star_schema, "CHECKS", [checks.unique(checks.Key("records", "key"))]
    )
    assert star_schema.run_checks(warehouse, {"records": observed_df}).passed
    assert metrics.get["last_task"] >= 3


def test_skewed_comment_join_is_split_across_tasks(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        }
    )
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id % 5_000)
    comments_df = spark.range(0, 90_000, numPartitions=8).select(
        key.alias("issue_url"), sha1(row_id.cast("string"))
    )
    issues_df = spark.range(5_000).select(
        row_id.alias("issue_id"), row_id.alias("issue_url")
    )
    joined_pdf = (
        facts.with_issue_id(comments_df, issues_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (joined_pdf.issue_id == joined_pdf.issue_url).all()
    assert joined_pdf.task.value_counts(normalize=True).max() < 0.15


def test_partitioning_long_threads_preserves_reply_gaps(bronze, messy_dir, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    comments_df = silver.current(bronze, COMMENTS, "issue_url", "user_id", "created_at")
    assert_matches_statement(
        discussions.compute_reply_gaps(comments_df, long_thread=3),
        "thread_reply_gaps",
        messy_dir,
    )
