import os
import tempfile

import pytest

from fraudwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="fraudwatch-tests-")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": folder, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fraudwatch-case-")
