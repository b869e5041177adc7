"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy of the tables with NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from crashlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]", app_name="crashlens-tests", shuffle_partitions=8,
        extra={"spark.sql.ansi.enabled": "true", "spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="crashlens-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="crashlens-test-")
