"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from spokehouse.session import SHARED_DIR_CONF_KEY, build_session
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.tables import Table
from tests.builders import write_data_folder
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST. Results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        SHARED_DIR_CONF_KEY: str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir}/derby.log",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Path to the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data():
    """Path to a provided dataset with two weeks of history."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Path to a generated dataset with edge cases and invalid records."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Path to a dataset whose tables are all empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def opened_folders(monkeypatch):
    """The set of directories scanned by table reads. Clear it before the step under test."""
    scanned_paths, original_scan = set(), Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, folders: scanned_paths.update(folders)
        or original_scan(table, folders),
    )
    return scanned_paths
