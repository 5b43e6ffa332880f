import os
import tempfile

import pytest

from martforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martforge-tests-")
    session = build_session("local[4]", app_name="martforge-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
