"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from fleetcast import create_session
from fleetcast.session import unless_set
from tests import odd_fleet
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session to expose any dependence on the session time zone."""
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of about forty devices."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small dataset in which nearly every device is an edge case, and return its path."""
    return odd_fleet.write(tmp_path_factory.mktemp("odd"), odd_fleet.tables())


@pytest.fixture
def as_if_huge(spark):
    with unless_set(spark, LARGE_DATA_SETTINGS):
        yield
