import pytest

from qalens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="qalens-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
