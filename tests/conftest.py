import os
from pathlib import Path

import pytest

from chartcoder.session import BROADCAST_LIMIT_KEY, session_builder
from chartcoder.sources.store import TableStore
from tests import tables


def data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    builder = session_builder("chartcoder-tests").master("local[*]")
    session = builder.config(
        map={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset: a few thousand notes with their codes, stored examples, logs and saved models."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset ten times the size of the sample, large enough to train models on."""
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Dataset with a few handwritten rows per table, covering every edge case the jobs must handle."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with saved dictionaries and models but no input rows."""
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), tables.make_artifact_tables()
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def settings_for_test(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def nothing_fits(settings_for_test):
    """Disable automatic broadcast joins and limit broadcasts to the first few dictionary entries and vectors."""
    settings_for_test(BROADCAST_LIMIT_KEY, 800)
    settings_for_test("spark.sql.autoBroadcastJoinThreshold", -1)
