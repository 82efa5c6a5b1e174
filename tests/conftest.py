import os
import tempfile

import pytest

from vitrina.session import local_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="vitrina-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="vitrina-test-"))
    yield session


@pytest.fixture(scope="session")
def small_folder():
    return data_dir("sf0.01")
