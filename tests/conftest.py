"""Shared fixtures."""

import pytest

from airledger.session import session_builder
from airledger.sources.store import Store
from tests import awkward_data
from tests.comparing import get_test_data_dir
from tests.making import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a DST gap (02:00 to 03:00 on 2024-03-10), which must not affect results."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = session_builder().master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def inbox(tmp_path):
    """Create an empty landing directory whose name requires URI escaping."""
    landing_dir = tmp_path / "landing 100%"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def all_inputs(awkward_tables, empty_tables):
    """Return the data directories used to check every query against its reference SQL."""
    return [get_test_data_dir("sf0.01"), awkward_tables, empty_tables]
