import os

import pytest

from flowcast.operators.lookup import MAX_BROADCAST_SETTING
from flowcast.operators.ordered import MIN_BLOCK_SETTING
from flowcast.session import build_session
from tests import awkward_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler; test jobs are too short to amortize its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            # This zone has a DST gap from 02:00 to 03:00 on 2025-03-30, which the test data covers.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory in which every table except ``networks`` is empty."""
    tables = {"networks": awkward_tables.build()["networks"]}
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def tiny_blocks(spark):
    """Lower the minimum block size so that even small groups are treated as skewed."""
    with settings(spark, {MIN_BLOCK_SETTING: "2"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    overrides = {
        MAX_BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
