import os

import pytest

from capacity_kb.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="capacity_kb_tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
