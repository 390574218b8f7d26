"""Shared fixtures: one local Spark session per test run and the sample tables.

The folder holding the sample data (with ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` inside) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01, sf0.1 and odd", returncode=2)
    return value


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlake-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from orderlake.session import build_session

    session = build_session(
        "orderlake-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
