"""Shared Spark session and test-data folder for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest

from riskframe.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskframe-test-")
    session = build_session("local[*]", app="riskframe-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session", autouse=True)
def many_slices():
    """Cut even the small test tables into several slices, so the slice offsets are exercised."""
    from riskframe.operators import ordering
    before = ordering.ROWS_PER_SLICE
    ordering.ROWS_PER_SLICE = 200
    yield
    ordering.ROWS_PER_SLICE = before
