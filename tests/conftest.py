"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import tempfile

import pytest

from compare import sf_dir
from panelcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="panelcast-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run outside a cluster: give the session its own checkpoint folder when none is set.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sf_dir("odd")
