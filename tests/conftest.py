import os

import pytest
from pyspark.sql import SparkSession

from tallycast.sources.lake import Lake
from tests import samples


@pytest.fixture(scope="session")
def spark():
    """Provide a local session with one task retry and a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("tallycast tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small datasets span multiple partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("messy"), samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "messy_data", "empty_data"])
def data(request):
    """Parametrise a test over the sample, dirty and empty data directories."""
    return request.getfixturevalue(request.param)
