import pytest

from ledgerflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", 8, app="ledgerflow-tests")
    yield session
