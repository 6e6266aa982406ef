"""Shared fixtures: one local Spark session and the landed test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders.
"""

from __future__ import annotations

import os

import pytest

from postflow.session import build_session


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "postflow-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.sql.adaptive.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")
