import os
import tempfile

import pytest

from marquee.session import build_session, checkpoint_root


def data_dir(scale: str) -> str:
    """Folder of one table set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="marquee-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    checkpoint_root(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="marquee-test-")
