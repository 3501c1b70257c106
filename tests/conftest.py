"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_TABLE_CONF, settings
from weighbridge import get_session, workspace
from weighbridge.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store_folder(spark, tmp_path, monkeypatch) -> Folder:
    """Isolate this test's materialized tables, since other applications may write to the shared folder."""
    workspace.shared_folder(spark)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return Folder(spark, str(tmp_path))


@pytest.fixture
def at_scale(spark):
    """Lower the thresholds so small tables use the large-table code paths: salted joins and sliced windows."""
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
