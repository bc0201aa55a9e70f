import os

import pytest
from pyspark.sql import SparkSession

from cytoloom.operators.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests.facility import make_dirty_tables, write_tables
from tests.sessions import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Query planning and code generation dominate the runtime on tiny tables.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # A time zone with a half-hour offset and DST exposes jobs that do not compute in UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["medium_data", "odd_data"])
def any_data(request):
    """Run a test on both the medium facility dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so small inputs take the code paths for hot keys and large lookups."""
    overrides = {
        BROADCAST_BYTES_SETTING: 0,
        GROUP_ROWS_SETTING: 12,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    """Run a test on both the default code paths and those for very large data."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
