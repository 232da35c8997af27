import os
import tempfile

import pytest

from adlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="adlens-test-")
    session = build_session("local[4]", app_name="adlens-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(work, "ckpt"),
                                   "spark.adlens.workDir": os.path.join(work, "out")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")
