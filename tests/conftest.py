import os

import pytest

from hourline.session import create_local_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session in a time zone with DST, since results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = create_local_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    """Path to a sample dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a small generated dataset of edge cases."""
    directory = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(directory)
    return str(directory)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Dataset path, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
