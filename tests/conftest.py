import tempfile

import pytest

from featurekit.session import build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session("featurekit-tests", master="local[8]", shuffle_partitions=8,
                            driver_memory="8g")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="featurekit-test-")
