import os

import pytest

from tillroll.session import build_session


def data_dir(scale: str) -> str:
    """A folder of test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="tillroll-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def tables():
    return data_dir("sf0.01")
