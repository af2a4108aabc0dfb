"""Shared fixtures: one local Spark session per test run and the test-data folders."""

from __future__ import annotations

import os

import pytest

from questlog.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoints"))
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[4]", "questlog-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": checkpoint,
        "spark.sql.warehouse.dir": warehouse,
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setCheckpointDir(checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
