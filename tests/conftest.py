import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tenure.session import builder

    out = tempfile.mkdtemp(prefix="tenure-tests-")
    session = (
        builder("tenure-tests", master="local[*]", shuffle_partitions=8)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", out)
    session.conf.set("spark.tenure.output.dir", out)
    from tenure.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session)
    yield session
    session.stop()
