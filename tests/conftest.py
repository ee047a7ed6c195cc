"""Shared Spark session and input folders for the tests.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and the
small `odd` copy with nulls and repeated keys, when present).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("creditdrift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # Hundreds of tests share this session: it keeps few plans of finished queries, and has room for them.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="creditdrift-test-"))
    yield session
