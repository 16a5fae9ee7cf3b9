"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="civicreq-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("civicreq-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(data_root: str, name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR``; tests on a folder that is not there are skipped."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_root}")
    return path
