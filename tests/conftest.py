import os

import pytest

from queuelens.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    # The test data spans this zone's daylight saving gap, which exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_data.generate_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_tables):
    return awkward_data.write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, awkward_tables):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in awkward_tables}
    )
