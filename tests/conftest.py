"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path
from sys import platform

import pytest
from pyspark.sql import SparkSession

from tests.deliveries import write_raw_tables, make_edge_case_rows
from tillwise.session import build_session

# Without its native library, Hadoop spawns a process for every local file it creates; vfork makes that faster.
LINUX_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseTransparentHugePages"
    if platform == "linux"
    else ""
)
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC {LINUX_OPTIONS}",
}
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the session configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def as_on_a_cluster(settings) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    settings(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
