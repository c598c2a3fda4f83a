"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from shoptrail import build_session
from shoptrail.runtime import settings
from shoptrail.sources.schemas import TASKS
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark uses the process time zone when converting timestamps to and from Python.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "shoptrail-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {TASKS: generate_edge_case_tables()[TASKS]}
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request, spark, data_root, awkward_dir, empty_dir):
    """Yield each dataset directory, with hot-key handling enabled for the edge-case dataset."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}):
        yield data_dirs[request.param]


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
