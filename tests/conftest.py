import os
from pathlib import Path

import pytest

from daytally import Warehouse, build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a session time zone far from both UTC and Buenos Aires to expose any dependence on it.
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def small_tables():
    """Path to the sample dataset with about 10 chats."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    """Path to the sample dataset with about 80 chats."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    """Path to the sample dataset with about 800 chats."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """All input and layer tables, with no rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(seed=1), ()),
    )


def _sample_data_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
