import os

import pytest

from fxspark.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("fxspark-tests", cores=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; named by TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")
