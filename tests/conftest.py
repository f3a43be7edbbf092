import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from issuemill.session import configure, session_builder
from issuemill.sources.warehouse import Warehouse
from tests.builders import write_dataset
from tests.messy import generate_messy_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # The suite runs many short jobs, which finish faster without the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder().master("local[*]").config(map=TEST_SETTINGS).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic dataset of about 1,000 issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Path to a small dataset in which nearly every row is an edge case."""
    return write_dataset(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(capsys, monkeypatch) -> Callable[[], str]:
    """Provide a function that returns the physical plans of all DataFrames written as Parquet since its last call."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out


@pytest.fixture
def all_plans(written_plans, monkeypatch) -> Callable[[], str]:
    """Like ``written_plans``, but also capture the plans of jobs that write landing files."""
    original_save = DataFrameWriter.save

    def explain_and_save(writer: DataFrameWriter) -> None:
        writer._df.explain()
        original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    return written_plans
