"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from table_comparison import duck_for


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[8]")
        .appName("civicrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicrank-test-"))
    yield s


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    d = os.path.join(data_dir(), "..", "odd") if not os.path.isdir(os.path.join(data_dir(), "odd")) \
        else os.path.join(data_dir(), "odd")
    d = os.path.normpath(d)
    if not os.path.isdir(d):
        pytest.skip("no odd tables next to the scale folders")
    return d


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck_for(sf_small)
