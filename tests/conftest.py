"""Fixtures for the shared Spark session, sample tables, and settings that exercise large-data code paths on small data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketflow.session import (
    BLOCK_ROWS_CONF,
    BROADCAST_BYTES_CONF,
    RECOMMENDED_SETTINGS,
)

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample dataset with about 24,000 staged bars."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the path to the sample dataset with about 2,400 staged bars."""
    return _sample_data_dir("sf0.001")


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Return a temporary path for the input tables that a test writes."""
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_blocks(setting):
    """Split keys with more than 70 rows into blocks. This threshold is smaller than the longest window."""
    setting(BLOCK_ROWS_CONF, "70")


@pytest.fixture
def no_broadcast(setting):
    """Treat every table as too large to broadcast."""
    setting(BROADCAST_BYTES_CONF, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["whole", "split"])
def any_blocks(request):
    """Run a test once with unsplit series and once with series split into blocks."""
    if request.param == "split":
        request.getfixturevalue("small_blocks")
