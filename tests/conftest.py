"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cartwheel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return data_dir("odd")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-test-")
