import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyward.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_HOT_ROWS_SETTING
from tallyward.session import build_session
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import SHARED_FOLDER_SETTING
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_raw_tables

SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "4",
    # Far from both UTC and the hospitals' time zone, to verify that results don't depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def skewed_spark(spark) -> SparkSession:
    """Return a session with a low hot-key threshold, so small tables exercise the skew-handling code paths."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "10")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session where broadcasts are planned as usual but exceed the size limit, simulating large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "1")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at three scale factors: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture
def root(tmp_path) -> Path:
    """Return an unused directory path whose name requires URL escaping."""
    return tmp_path / "ware house+1"


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    return Warehouse.at(spark, str(root))
