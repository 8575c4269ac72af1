"""Shared fixtures: the Spark session and the input data folders for query tests."""

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.store import TableStore
from tests import rough_tables
from tests.helpers import session_settings

# Disable automatic broadcasts and partition coalescing so that even tiny inputs exercise the
# large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-data and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tables_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    rough_tables.write_dirty_copy(tables_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(params=["sample", "rough"])
def data_dir(request, spark):
    """Run a test on sample data, then on dirty data with large-data settings and a DST time zone."""
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
        return
    settings = {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "America/New_York"}
    with session_settings(spark, settings):
        yield request.getfixturevalue("rough_dir")
