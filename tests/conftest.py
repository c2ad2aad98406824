import os
import sys
import tempfile
import uuid

import pytest

from relaytide.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8, app="relaytide-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="relaytide-tests-"))
    # A fresh line of runs: jobs must do their work now, not find output committed by an earlier session.
    s.conf.set("spark.relaytide.runTag", f"tests-{uuid.uuid4().hex}")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def medium(data_root):
    return f"{data_root}/sf0.01"
