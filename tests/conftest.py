"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from placestat.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="placestat-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.sql.execution.arrow.pyspark.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placestat-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows beside the scale folders")
    return path


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="placestat-run-")
