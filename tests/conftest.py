"""Shared fixtures: one local Spark session, the sample data folders, and a
comparison of a Spark result with DuckDB reference SQL over the same files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from probelake.session import build_session
from row_checks import data_root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="probelake-tests-")
    session = build_session(
        "probelake-tests",
        master="local[4]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    yield session
    session.stop()
