import os

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.sizes import BATCH_BYTES_SETTING
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Use four cores and allow two attempts per task.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def source(tmp_path):
    """Create an empty directory for a test's input tables."""
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    return str(source_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def one_file_per_batch(configure):
    configure({BATCH_BYTES_SETTING: "1"})


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def small_batches(configure):
    """Limit batches to about one edge-case data file, so streams over that data run several batches."""
    configure({BATCH_BYTES_SETTING: "10000"})


@pytest.fixture
def small_tasks(configure, monkeypatch):
    """Reduce the task size to a few thousand rows for streams that tune partitioning by data size."""
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    monkeypatch.setattr(
        "tallyhouse.sources.sizes.SMALL_TASK_BYTES", 2**14, raising=False
    )
