"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the sample tables at each scale factor."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from roadloom import catalog
from roadloom.schemas import INPUT_TABLES
from roadloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import arrow_table, collect_tuples, write_tables

# Tuned for thousands of short jobs that each process a few rows.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

SESSION_SETTINGS = {
    "spark.master": "local[4]",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("roadloom tests", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that creates a DataFrame with the schema of the named input table."""
    return lambda name, rows: spark.createDataFrame(
        arrow_table(name, rows), INPUT_TABLES[name]
    )


@pytest.fixture
def report(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a function that runs the named query on the given input rows and collects the result as sorted tuples."""
    return lambda name, **tables: collect_tuples(
        catalog.get_all_queries()[name](spark, write_tables(tmp_path, **tables))
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings, and restore the original values after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
