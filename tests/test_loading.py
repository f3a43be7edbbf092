import json
from datetime import datetime
from random import Random

import pytest

from issuemill.quality.audits import audit_lines
from issuemill.sources import compaction
from issuemill.sources.archive import LandingArchive
from issuemill.sources.bronze import LoadOutcome, MalformedLinesError
from issuemill.sources.dataset import SCHEMAS
from issuemill.sources.landing import Landing
from issuemill.sources.queries import load_bronze_changed_files
from tests.builders import (
    make_bronze,
    day,
    make_dataframe,
    write_landing_file,
    loaded,
    write_dataset,
)
from tests.comparison import tuples

ISSUES_FILE = "raw/issues/a/issues_raw.json"
LABELS_FILE = "raw/labels/a/labels_raw.json.gz"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder) -> Landing:
    return Landing(spark, str(folder))


def test_load_quarantines_malformed_lines_and_continues(warehouse, folder, landing):
    # Synthetic lines, intentionally corrupted.
    write_landing_file(
        folder,
        ISSUES_FILE,
        b'{"id": 1',
        b"",
        b"  ",
        b"NULL",
        b"\\N",
        b'{"title": "a\xffb"}',
        b'{"title": "NULL"}',
    )
    write_landing_file(folder, LABELS_FILE, {"id": 2}, {"id": 2})
    write_landing_file(folder, "raw/pulls/a/other.json", {"id": 3})
    bronze = warehouse.bronze
    assert bronze.load(landing, day(1)) == LoadOutcome(
        file_count=2, rejected_lines=1, offending_file=ISSUES_FILE
    )
    assert tuples(bronze.table("issues"), "raw_json") == [
        ('{"title": "NULL"}',),
        ('{"title": "a�b"}',),
    ]
    assert tuples(bronze.table("labels")) == [('{"id": 2}', day(1), LABELS_FILE)] * 2
    assert tuples(bronze.rejects()) == [('{"id": 1', day(1), ISSUES_FILE)]


def test_all_files_are_loaded_regardless_of_name(warehouse, folder, landing):
    names = [
        ".github/f.json",
        "_tools/f.json.gz",
        "a/.f",
        "a/_f.json",
        "a/f.json",
        "b/issues.part1",
        "c:d/e:f",
        "top",
    ]
    for name in names:
        write_landing_file(folder, f"raw/issues/{name}", {"name": name})
    assert warehouse.bronze.load(landing, day(1)) == LoadOutcome(file_count=len(names))
    expected = [(f"raw/issues/{name}", json.dumps({"name": name})) for name in names]
    assert (
        tuples(warehouse.bronze.table("issues"), "source_file", "raw_json") == expected
    )


def test_unreadable_file_is_reported_and_loaded_once_after_repair(
    warehouse, folder, landing
):
    other_labels_file = "raw/labels/b/labels_raw.json.gz"
    bronze = warehouse.bronze
    write_landing_file(folder, LABELS_FILE, *({"id": i} for i in range(50_000)))
    write_landing_file(folder, other_labels_file, {"id": -1})
    # Truncate the file to make it unreadable.
    original_bytes = (folder / LABELS_FILE).read_bytes()
    (folder / LABELS_FILE).write_bytes(original_bytes[: len(original_bytes) // 2])
    with pytest.raises(MalformedLinesError, match="1 unreadable"):
        bronze.load(landing, day(1), ["labels"], on_error="abort")
    assert bronze.load(landing, day(1)) == LoadOutcome(
        2, 0, LABELS_FILE, failed_files=1
    )
    (folder / LABELS_FILE).write_bytes(original_bytes)
    for run_day in (2, 3):
        bronze.load(landing, day(run_day), ["labels"])
    history_df = (
        bronze.history()
        .filter(f"source_file = '{LABELS_FILE}'")
        .selectExpr("run_at", "action", "error <> ''")
    )
    assert tuples(history_df) == [
        (day(1), "failed", True),
        (day(2), "new", None),
        (day(3), "unchanged", None),
    ]
    assert tuples(bronze.table("labels").groupBy("ingestion_timestamp").count()) == [
        (day(1), 1),
        (day(2), 50_000),
    ]


def test_unreadable_file_names_are_not_inlined_in_query_plans(
    warehouse, folder, landing, written_plans, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "10000"})
    write_landing_file(folder, LABELS_FILE, {"id": 1})
    for i in range(20):
        # Synthetic files, intentionally truncated.
        (folder / f"raw/labels/a/damaged-{i}.gz").write_bytes(
            (folder / LABELS_FILE).read_bytes()[:15]
        )
    assert warehouse.bronze.load(landing, day(1), ["labels"]).failed_files == 20
    assert "damaged-" not in written_plans()
    assert tuples(warehouse.bronze.table("labels"), "source_file") == [(LABELS_FILE,)]


def test_aborted_entity_load_does_not_block_other_entities(warehouse, folder, landing):
    write_landing_file(folder, ISSUES_FILE, b"not json")
    write_landing_file(folder, LABELS_FILE, {"id": 2})
    with pytest.raises(MalformedLinesError):
        warehouse.bronze.load(landing, day(1), on_error="abort")
    assert tuples(warehouse.bronze.history(), "source_file", "rows_loaded") == [
        (LABELS_FILE, 1)
    ]


def test_compaction_splits_ranges_at_gaps_and_expands_back_to_bronze(spark, warehouse):
    rows = [
        *loaded(1, "x", None, None),
        *loaded(2, "x", ""),
        *loaded(4, "x", None),
        *loaded(3, "x", file="other"),
    ]
    assert tuples(
        compaction.compact(warehouse, make_bronze(spark, issues=rows), "issues").drop(
            "source_file"
        )
    ) == [
        (None, day(1), day(1), 2),
        (None, day(4), day(4), 1),
        ("", day(2), day(2), 1),
        ("x", day(1), day(4), 3),
        ("x", day(3), day(3), 1),
    ]
    assert sorted(
        tuples(compaction.expand_compacted_bronze(warehouse).table("issues")), key=str
    ) == sorted(set(rows), key=str)


def test_only_new_and_changed_files_are_appended(warehouse, folder, landing):
    write_landing_file(folder, ISSUES_FILE, {"id": 1})
    write_landing_file(folder, LABELS_FILE, {"id": 2})
    bronze = warehouse.bronze
    bronze.load(landing, day(1))
    write_landing_file(folder, ISSUES_FILE, {"id": 1})
    bronze.load(landing, day(3))
    assert bronze.load(landing, day(3)) == LoadOutcome()
    with pytest.raises(ValueError, match="Cannot load"):
        bronze.load(landing, day(2))
    assert tuples(bronze.table("issues"), "ingestion_timestamp") == [
        (day(1),),
        (day(3),),
    ]
    assert tuples(
        bronze.history(), "run_at", "source_file", "action", "rows_loaded"
    ) == [
        (day(1), ISSUES_FILE, "new", 1),
        (day(1), LABELS_FILE, "new", 1),
        (day(3), ISSUES_FILE, "changed", 1),
        (day(3), LABELS_FILE, "unchanged", 0),
    ]


def test_incremental_load_does_not_broadcast_file_list(
    warehouse, folder, landing, written_plans
):
    write_landing_file(folder, "raw/issues/b/issues_raw.json", {"id": 0})
    for run_day in (1, 2):
        write_landing_file(folder, ISSUES_FILE, *[{"id": run_day}] * run_day)
        warehouse.bronze.load(landing, day(run_day), ["issues"])
    plans = written_plans()
    assert "Join" in plans
    assert "Broadcast" not in plans
    assert tuples(
        warehouse.bronze.table("issues").groupBy("ingestion_timestamp").count()
    ) == [(day(1), 2), (day(2), 2)]


def test_archive_load_does_not_broadcast_versions_or_lines(spark, tmp_path, all_plans):
    first_version = datetime(2025, 1, 1, 8)
    superseded_version = datetime(2025, 1, 2, 8)
    latest_version = datetime(2025, 1, 2, 9)
    line_counts = {first_version: 1, superseded_version: 3, latest_version: 2}
    lines = [
        (ISSUES_FILE, version, i + 1, b"{}")
        for version, line_count in line_counts.items()
        for i in range(line_count)
    ]
    data_dir = write_dataset(tmp_path / "data", landing_lines=lines)
    history_df = load_bronze_changed_files(spark, data_dir, run_times=[day(2), day(3)])
    history_df.explain()
    plans = all_plans()
    assert "line_bytes" in plans
    assert "Broadcast" not in plans
    assert tuples(history_df) == [
        (day(2), ISSUES_FILE, first_version, "new", 1),
        (day(3), ISSUES_FILE, latest_version, "changed", 2),
    ]


def test_aborted_load_leaves_no_output_and_can_be_retried(
    warehouse, folder, landing, tmp_path
):
    write_landing_file(folder, ISSUES_FILE, {"id": 1}, b"not json")
    with pytest.raises(MalformedLinesError, match=ISSUES_FILE):
        warehouse.bronze.load(landing, day(1), ["issues"], on_error="abort")
    assert not list(tmp_path.rglob("*.parquet"))
    write_landing_file(folder, ISSUES_FILE, {"id": 1})
    warehouse.bronze.load(landing, day(1), on_error="abort")
    assert tuples(warehouse.bronze.history(), "action", "rows_loaded") == [("new", 1)]


def test_load_ignores_stale_parts_from_previous_file_version(spark, warehouse):
    line_counts = {datetime(2025, 1, 1, 8): 5, datetime(2025, 1, 2, 8): 3}
    lines = [
        (LABELS_FILE, version, i + 1, b"{}")
        for version, line_count in line_counts.items()
        for i in range(line_count)
    ]
    archive = LandingArchive(
        make_dataframe(spark, lines, SCHEMAS["landing_lines"]), lines_per_part=2
    )
    for run_at in (day(2), day(3)):
        warehouse.bronze.load(archive.restore(run_at), run_at)
    assert archive.landing.parts().count() == 2
    assert tuples(
        warehouse.bronze.history(), "run_at", "source_file", "action", "rows_loaded"
    ) == [
        (day(2), LABELS_FILE, "new", 5),
        (day(3), LABELS_FILE, "changed", 3),
    ]


def test_audit_of_corrupted_lines_matches_python_parsing(spark):
    # Synthetic record, intentionally corrupted at random offsets.
    record = r'{"id": -1.5e3, "tags": [true, null, {}], "text": "é€😀 \n \u00e9 \""}'.encode()
    fuzz_bytes = [
        bytes([byte]) for byte in b'{}[]",:\\/01.e-+ \t\r\x00\x80\xa0\xc0\xed\xf4\xff'
    ] + [b""]
    rng, lines, expected = Random(1), [], []
    for line_no in range(3_000):
        offset = rng.randrange(len(record) + 1)
        line = (
            record[:offset]
            + b"".join(rng.choices(fuzz_bytes, k=2))
            + record[offset + rng.choice([0, 1, 2, 99]) :]
        )
        lines.append((ISSUES_FILE, day(1), line_no, line))
        text = line.decode(errors="replace")
        try:
            json.loads(text)
        except ValueError:
            expected.append(
                (line_no, "malformed" if text.strip(" ") else "blank", text)
            )
        else:
            expected += [(line_no, "repaired", text)] if text.encode() != line else []
    findings_df = audit_lines(make_dataframe(spark, lines, SCHEMAS["landing_lines"]))
    assert tuples(findings_df, "line_no", "finding", "line_text") == expected
