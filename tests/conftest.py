import os

import pytest

from tests.support import awkward
from tests.support.tables import write_dataset
from tillhouse.session import SHARED_DIR_SETTING, build_session

SETTINGS = {
    # Spark's fixed per-task and per-query overhead dominates on small tables.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.shuffle.partitions": "4",
    # Keep small inputs in multiple partitions so work is distributed as it is on a cluster.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Use a time zone with DST to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["awkward", "empty"])
def built_dir(request):
    """Like ``data_dir`` but without the standard dataset, for variants of a job already tested on it."""
    return request.getfixturevalue(f"{request.param}_dir")
