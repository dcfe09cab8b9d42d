import os
import tempfile

import pytest

from siteworks.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="siteworks-test-")
    session = build_session(
        "local[4]",
        app="siteworks-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
