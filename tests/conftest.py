import os
import tempfile

import pytest

from tillroll.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[4]",
        app_name="tillroll-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tillroll-test-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-checkpoint-"))
    if not session.conf.get("tillroll.output.dir", None):
        session.conf.set("tillroll.output.dir", tempfile.mkdtemp(prefix="tillroll-test-out-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-")
