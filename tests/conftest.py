import os
import tempfile

import pytest

from railfeed.session import builder, configure


def data_root() -> str:
    """Folder holding the sample folders sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = builder("local[4]", app="railfeed-tests", shuffle_partitions=4).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="railfeed-tests-"))
    configure(session)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="railfeed-case-")
