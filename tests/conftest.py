import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorevane.session import get_session
from tests.tables import write_dirty_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,rough",
        help="folders in TEST_DATA_DIR on which whole results are compared; 'rough' is a spoiled copy of sf0.001",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = SparkSession.getActiveSession() or get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory):
    return write_dirty_tables(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def tables(request, rough):
    return (
        rough
        if request.param == "rough"
        else str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    )
