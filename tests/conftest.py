"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from deskpulse.session import build_session
from reference_compare import data_root, duck_for


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="deskpulse-test-")
    session = build_session(
        "deskpulse-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.default.parallelism": "4",
              "spark.driver.memory": "4g",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="deskpulse-out-")


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
