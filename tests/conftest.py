"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadpulse.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01`` or ``sf0.1``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "8",
                                               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def tiny_root():
    return data_root("sf0.001")
