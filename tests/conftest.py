import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from shelfwise.config import build_session
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-", dir="/tmp")
    session = build_session("local[4]", "shelfwise-tests", 8,
                            {"spark.checkpoint.dir": scratch + "/checkpoints",
                             "spark.sql.warehouse.dir": scratch + "/warehouse",
                             "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest scale."""
    return sf("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sf("sf0.01")
