import os

import pytest

from tests import awkward_tables
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that failed tasks are retried, as they would be on a cluster.
    session = build_session("tillcast tests", "local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write_all_tables(
        spark, str(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(params=["small_data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """Return an output path with special characters, to catch readers that treat it as a glob or URL."""
    return str(tmp_path / "out [1] 50%")
