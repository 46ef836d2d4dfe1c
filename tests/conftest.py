import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from auditorium.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="auditorium-tests-")
    session = build_session("auditorium-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    """The smallest stored tables; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="auditorium-case-")
