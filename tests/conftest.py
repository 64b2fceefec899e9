"""Shared fixtures for the Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from nightledger.session import build_session, session_settings
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.tables import ParquetTables
from nightledger.storage.warehouse import Warehouse
from tests.hard_tables import write_edge_case_tables, write_skewed_copy
from tests.support import (
    LARGE_DATA_CONF,
    merge_tables,
    make_cardholder_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone whose DST starts within the sample data's date range; results must not depend on it.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def drop_dir(tmp_path):
    return tmp_path / "drop folder"


@pytest.fixture
def drop(spark, drop_dir):
    return DropFolder(spark, str(drop_dir))


@pytest.fixture
def source(spark, tmp_path):
    """A source system with two clients, ann and bob."""
    tables = merge_tables(
        make_cardholder_rows("ann", "source"), make_cardholder_rows("bob", "source")
    )
    return ParquetTables(spark, write_tables(tmp_path / "source", **tables))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def lopsided_dir(sample_dir, tmp_path_factory):
    return write_skewed_copy(sample_dir, tmp_path_factory.mktemp("lopsided"))


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("crowded"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "lopsided"])
def data_dir(request):
    """Run with the sample tables on the default code paths, and a skewed, dirtier copy on the large-data code paths."""
    if request.param == "lopsided":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
