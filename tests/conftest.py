import os

import pytest

from vintagelake.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("vintagelake-tests", cores="*", partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
