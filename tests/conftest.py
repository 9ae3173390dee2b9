import os
import tempfile

import pytest

from rivulet.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="rivulet-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a local scratch folder is fine here.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")
