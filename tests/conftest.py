import os
from pathlib import Path

import pytest

from lanewise.session import get_session
from tests.awkward_feed import generate_edge_case_tables
from tests.support import Inbox, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a fractional UTC offset (+05:30) to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    )
    yield session
    session.stop()


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def silent_dir(tmp_path_factory):
    """Return a data directory with the road network and reference tables but no reports."""
    tables = generate_edge_case_tables(seed=1) | {
        "position_reports": [],
        "report_lines": [],
    }
    return write_tables(tmp_path_factory.mktemp("silent"), tables)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)
