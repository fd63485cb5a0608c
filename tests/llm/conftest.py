import pytest

from vintagelake.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("vintagelake-tests", cores="*", partitions=8)
    yield s
    s.stop()
