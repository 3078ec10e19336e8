"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from stationlake.session import build_session
from tests.awkward import build_edge_case_tables
from tests.builders import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # Hadoop spawns a process for each of the many small files the tests write, so use vfork.
        # Little code runs more than once, so limit JIT compilation.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
        ),
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.retainedExecutions": "10",
    }
    return build_session("stationlake tests", settings)


def get_sample_folder(scale: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], str]:
    """Return a function that resolves a dataset name to its directory.

    The name is a scale factor under TEST_DATA_DIR, or one of the generated datasets, ``awkward`` and ``empty``.
    """
    generated_dirs = {
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }
    return lambda name: generated_dirs.get(name) or get_sample_folder(name)


@pytest.fixture
def session_settings(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_settings = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def many_partitions(session_settings: Callable[[Mapping[str, str]], None]) -> None:
    """Disable AQE partition coalescing so that small inputs span all shuffle partitions, as large inputs would."""
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
