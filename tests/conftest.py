import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark import cloudpickle

import tests
from tideline.session import build_session

# Functions defined in the tests are sent to Python workers by value, so the
# workers need not import this folder, wherever pytest is started from.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    session = build_session("tideline-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
