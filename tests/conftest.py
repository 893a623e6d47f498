import os
import tempfile

import pytest

from encore.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="encore-test-ckpt-")
    session = build_session(
        master="local[8]", app_name="encore-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoints,
               "spark.driver.memory": "8g",
               "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
