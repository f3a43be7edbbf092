from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from issuemill.session import configure
from issuemill.sources import commits, scratch, tables
from issuemill.sources.files import Folder
from tests.builders import day, make_dataframe
from tests.comparison import tuples

SCHEMA = "key string, value int, ingestion_timestamp timestamp_ntz"


@pytest.fixture
def table(spark, warehouse) -> tables.Table:
    stored = warehouse.gold("numbers")
    stored.merge(
        make_dataframe(
            spark, [("a", 1, day(1)), ("b", 1, day(2)), (None, 1, day(1))], SCHEMA
        ),
        ["key"],
    )
    return stored


def test_later_merges_win_and_nothing_is_deleted(spark, table):
    table.merge(
        make_dataframe(
            spark, [("a", 2, day(3)), (None, 2, day(3)), ("c", 2, day(3))], SCHEMA
        ),
        ["key"],
    )
    table.merge(make_dataframe(spark, [("a", 3, day(4))], SCHEMA), ["key"])
    table.merge(make_dataframe(spark, [], SCHEMA), ["key"])
    assert tuples(table.read(), "key", "value") == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]
    wanted = make_dataframe(spark, [("a",), (None,)], "key string")
    assert tuples(table.read_matching(wanted), "key", "value") == [(None, 2), ("a", 3)]
    assert table.high_water_mark() == day(4)


def test_the_rows_merged_since_a_version_are_known_until_the_table_is_rewritten(
    spark, table
):
    table.merge(make_dataframe(spark, [("b", 2, day(3))], SCHEMA), ["key"])
    version = table.version()
    table.merge(
        make_dataframe(spark, [("a", 2, day(3)), (None, 2, day(3))], SCHEMA), ["key"]
    )
    table.merge(
        make_dataframe(spark, [("a", 3, day(4)), ("a", 3, day(4))], SCHEMA), ["key"]
    )
    assert tuples(table.merged_since(version), "key", "value") == [
        (None, 2),
        ("a", 3),
        ("a", 3),
    ]
    table.compact()
    table.merge(make_dataframe(spark, [("c", 1, day(5))], SCHEMA), ["key"])
    assert table.merged_since(version) is None


def test_the_rare_rows_of_a_sparse_slot_are_found_without_scanning_the_others(
    spark, capsys
):
    slot = scratch.SparseCheckpoint(spark, "note")
    schema = "key string, note string"
    assert tuples(slot.store(make_dataframe(spark, [], schema))[0]) == []
    rows = [(None, None), ("a", None), ("a", None), ("b", "rare")]
    stored, count = slot.store(make_dataframe(spark, rows, schema), F.count("note"))
    assert (tuples(stored), count) == (rows, 1)
    stored.filter("note is not null").explain()
    (scan,) = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert "PartitionFilters: []" not in scan
    assert tuples(slot.extend(make_dataframe(spark, [("c", None)], schema))) == [
        *rows,
        ("c", None),
    ]
    assert tuples(slot.filled_rows()) == [("b", "rare")]


def test_a_failed_write_leaves_the_table_as_it_was(spark, table):
    before = tuples(table.read())
    failing = (
        table.read()
        .withColumn("value", raise_error(col("key")).cast("int"))
        .dropna(subset="key")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing.repartition(2))
    assert tuples(table.read()) == before
    assert table.high_water_mark() == day(2)


def test_a_table_can_be_replaced_by_a_function_of_itself(table):
    assert tuples(table.replace(table.read().filter(col("key") == "a")), "key") == [
        ("a",)
    ]
    assert table.high_water_mark() == day(1)
    assert len(table.obsolete_folders()) == 1


def test_columns_can_be_added_but_not_retyped(spark, table):
    table.merge(
        make_dataframe(spark, [("a", "new")], "key string, note string"), ["key"]
    )
    assert tuples(table.read(), "key", "value", "note") == [
        (None, 1, None),
        ("a", None, "new"),
        ("b", 1, None),
    ]
    with pytest.raises(ValueError, match="cannot change its type"):
        table.merge(
            make_dataframe(spark, [("a", "one")], "key string, value string"), ["key"]
        )


def test_a_labelled_write_happens_once(spark, table):
    for _ in range(2):
        table.append(make_dataframe(spark, [("c", 1, day(3))], SCHEMA), label="batch-1")
    assert table.read().count() == 4


def test_deltas_are_folded_in_without_changing_the_contents(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_FROM_DELTAS", 2)
    for value in (2, 3):
        table.merge(make_dataframe(spark, [("a", value, day(value))], SCHEMA), ["key"])
    assert len(table.obsolete_folders()) == 3
    assert tuples(table.read(), "key", "value") == [(None, 1), ("a", 3), ("b", 1)]
    assert table.high_water_mark() == day(3)


@pytest.mark.parametrize("ids", [["2", "2"], ["2", None]])
def test_a_fact_refuses_a_delta_with_a_repeated_or_null_key(spark, warehouse, ids):
    fact = warehouse.gold("fact_issues")
    fact.merge(make_dataframe(spark, [("1",)], "issue_id string"), ["issue_id"])
    with pytest.raises(ValueError, match="Refused"):
        fact.merge(
            make_dataframe(spark, [(each,) for each in ids], "issue_id string"),
            ["issue_id"],
        )
    assert tuples(fact.read()) == [("1",)]


def test_a_merge_makes_as_many_file_calls_after_ten_thousand_commits_as_after_ten(
    spark, warehouse, monkeypatch
):
    def calls_after(commit_count: int) -> list[str]:
        name = f"after_{commit_count}"
        rows = make_dataframe(spark, [("a", 1, day(1))], SCHEMA)
        calls = []
        warehouse.gold(name).replace(rows)
        # The history is made up: every later state repeats the first.
        root = Path(warehouse.path, "gold", name)
        state = (root / "_commits/00000001.json").read_text()
        for version in range(2, commit_count + 1):
            (root / f"_commits/{version:08d}.json").write_text(state)
        Folder(spark, str(root)).overwrite_text("_newest_commit", str(commit_count))
        with monkeypatch.context() as patch:
            for method in (
                "exists",
                "names",
                "matching",
                "size",
                "read_text",
                "overwrite_text",
            ):
                real = getattr(Folder, method)
                patch.setattr(
                    Folder,
                    method,
                    lambda *given, real=real: calls.append(real.__name__)
                    or real(*given),
                )
            warehouse.gold(name).merge(rows, ["key"])
        assert (root / f"_commits/{commit_count + 1:08d}.json").exists()
        return calls

    few = calls_after(10)
    assert calls_after(10_000) == few and "names" not in few


@pytest.mark.parametrize("hint", ["", "1"])
def test_a_lost_or_lagging_hint_hides_no_commit(spark, warehouse, table, hint):
    table.merge(make_dataframe(spark, [("c", 1, day(3))], SCHEMA), ["key"])
    Path(warehouse.path, "gold/numbers/_newest_commit").write_text(hint)
    assert table.read().count() == 4


def test_small_appends_are_folded_in_tiers(spark, warehouse, monkeypatch):
    monkeypatch.setattr(commits, "APPENDS_PER_FOLD", 2)
    log = warehouse.gold("log")
    schema = "line string, ingestion_timestamp timestamp_ntz, source_file string"
    for number in (1, 2, 3, 4, 4, 5):
        rows = make_dataframe(
            spark,
            [(line, day(number), "raw/issues/a/f.json") for line in ("{}", "{")],
            schema,
        )
        log.append(rows, f"stream.{number}")
        warehouse.bronze.append(rows, f"stream.{number}")
    for path in ("gold/log", "bronze"):
        assert [
            each.tier
            for each in commits.read_latest_state(
                Folder(spark, f"{warehouse.path}/{path}")
            ).live
        ] == [2, 0]
    assert log.read().count() == 10
    assert tuples(
        warehouse.bronze.table("issues").union(warehouse.bronze.rejects())
    ) == tuples(log.read())


def test_a_missing_table_is_empty_only_if_it_has_a_schema(warehouse):
    assert warehouse.gold("missing", SCHEMA).read().count() == 0
    assert warehouse.gold("missing").high_water_mark() is None
    with pytest.raises(FileNotFoundError):
        warehouse.gold("missing").read()


def test_intermediate_results_lie_in_the_shared_folder_and_only_they_are_removed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    (tmp_path / "foreign.parquet").touch()
    with scratch.staged(spark, spark.range(0, 3, numPartitions=1)) as stored:
        assert stored.count() == 3
        assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert list(tmp_path.rglob("*.parquet")) == [tmp_path / "foreign.parquet"]


def test_a_cluster_must_name_the_shared_folder():
    cluster = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    named = SimpleNamespace(
        sparkContext=cluster, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(named) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=cluster, conf={}))


def test_tuning_gives_way_to_the_caller_but_the_time_zone_does_not(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "16m"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
