"""Tests for landed file I/O by name: task count scales with data size, and each line is processed exactly once."""

import bz2
import gzip
import struct
import zlib
from codecs import BOM_UTF8
from functools import partial
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from issuemill.sources import landed_files, landing
from issuemill.sources.landing import Landing
from tests.builders import day, write_landing_file
from tests.comparison import tuples


def test_load_does_not_launch_one_task_per_repository(
    spark, warehouse, tmp_path, set_conf
):
    set_conf({"spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"})
    sc = spark.sparkContext
    folder = tmp_path / "landing"
    repository_count = 100 + sc.defaultParallelism
    tracker = sc.statusTracker()
    for i in range(repository_count):
        write_landing_file(folder, f"raw/issues/{i}/issues_raw.json", {"id": i})
    previous_job_ids = set(tracker.getJobIdsForGroup())
    warehouse.bronze.load(Landing(spark, str(folder)), day(1), ["issues"])
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < repository_count
    assert warehouse.bronze.table("issues").distinct().count() == repository_count


def test_load_does_not_launch_one_task_per_snappy_file(
    spark, warehouse, tmp_path, set_conf
):
    sc = spark.sparkContext
    folder = tmp_path / "landing"
    file_count = 100 + 4 * sc.defaultParallelism
    tracker = sc.statusTracker()
    (folder / "raw/issues").mkdir(parents=True)
    for i in range(file_count):
        line = b"%d\n" % i
        block = pa.compress(line, "snappy", asbytes=True)
        (folder / f"raw/issues/{i}.snappy").write_bytes(
            struct.pack(">II", len(line), len(block)) + block
        )
    landing_zone = Landing(spark, str(folder))
    previous_job_ids = set(tracker.getJobIdsForGroup())
    # Cluster sessions leave this config unset.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    set_conf({parallelism_key: "10000"})
    spark.conf.unset(parallelism_key)
    warehouse.bronze.load(landing_zone, day(1), ["issues"])
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < file_count
    expected = sorted((f"raw/issues/{i}.snappy", str(i)) for i in range(file_count))
    assert (
        tuples(warehouse.bronze.table("issues"), "source_file", "raw_json") == expected
    )


@pytest.mark.parametrize("bytes_per_task", [1_000, 1_001])
def test_large_file_is_split_across_tasks_with_lines_intact(
    spark, tmp_path, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(landing, "BYTES_PER_TASK", bytes_per_task)
    lines = [
        *(f"{i:09}" for i in range(300)),
        "",
        "é" * 2_000,
        "carriage\r",
        "no line end",
    ]
    (tmp_path / "raw/issues").mkdir(parents=True)
    (tmp_path / "raw/issues/long.json").write_bytes(
        BOM_UTF8 + "\n".join(lines).encode()
    )
    rows = (
        Landing(spark, str(tmp_path))
        .lines()
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.line for row in sorted(rows, key=lambda row: row.position[1:])] == lines
    assert len({row.task for row in rows}) > 1


def test_write_files_writes_complete_files_and_reports_in_one_batch(tmp_path):
    (tmp_path / "drafts").mkdir()
    files = {f"raw/{i}/f.json.gz": [b"%d\n" % i, b"", b"{}\n"] for i in range(50)}
    rows = [
        {"name": name, "content": line}
        for name, lines in files.items()
        for line in lines
    ]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=7)
    (report,) = landed_files.write_files(
        tmp_path.as_uri(), "drafts", iter([batches[0][:0], *batches])
    )
    assert report["name"].to_pylist() == list(files)
    for name, lines in files.items():
        assert gzip.decompress((tmp_path / name).read_bytes()) == b"".join(lines)


def test_load_reads_concatenated_streams_for_each_codec(spark, warehouse, tmp_path):
    compressors = {
        "bz2": bz2.compress,
        "deflate": zlib.compress,
        "gz": gzip.compress,
        "gzip": gzip.compress,
    }
    folder = tmp_path / "landing"
    (folder / "raw/issues/a [b]").mkdir(parents=True)
    for suffix, compress in compressors.items():
        (folder / f"raw/issues/a [b]/f.{suffix}").write_bytes(
            compress(b"1\n") + compress(b"2\n")
        )
    warehouse.bronze.load(Landing(spark, str(folder)), day(1), ["issues"])
    expected = [
        (f"raw/issues/a [b]/f.{suffix}", line)
        for suffix in compressors
        for line in "12"
    ]
    assert (
        tuples(warehouse.bronze.table("issues"), "source_file", "raw_json") == expected
    )


def test_standard_codec_files_are_validated_and_read_without_collecting_names(
    spark, warehouse, tmp_path
):
    zstd_compress = partial(pa.compress, codec="zstd", asbytes=True)
    compressors = {
        "GZip": gzip.compress,
        "deflate": zlib.compress,
        "gzip": gzip.compress,
        "zstd": zstd_compress,
    }
    text = b"".join(b"%d\n" % i for i in range(1_000))
    contents = {
        f"raw/issues/{i}.{suffix}": compress(text)
        for i, (suffix, compress) in enumerate(compressors.items())
    }
    folder = tmp_path / "landing"
    bronze = warehouse.bronze
    (folder / "raw/issues").mkdir(parents=True)
    for name, content in contents.items():
        # Synthetic files, intentionally truncated.
        (folder / name).write_bytes(content[: len(content) // 2])
    landing_zone = Landing(spark, str(folder))
    assert (
        landing_zone.parts()
        .select(landing.reading_plan(lit(True)))
        .first()[0]
        .hadoop_names
        == []
    )
    bronze.load(landing_zone, day(1), ["issues"])
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    bronze.load(landing_zone, day(2), ["issues"])
    expected = [
        (name, *load)
        for name in contents
        for load in ((day(1), "failed", 0), (day(2), "new", 1_000))
    ]
    assert (
        tuples(bronze.history(), "source_file", "run_at", "action", "rows_loaded")
        == expected
    )


def test_large_compressed_file_is_read_once_without_splitting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "BYTES_PER_TASK", 50_000)
    line = Random(1).randbytes(60_000).hex()
    (tmp_path / "raw/issues").mkdir(parents=True)
    (tmp_path / "raw/issues/long.deflate").write_bytes(
        zlib.compress(f"{line}\nlast".encode())
    )
    assert tuples(Landing(spark, str(tmp_path)).lines(), "line") == [(line,), ("last",)]
