"""Shared fixtures: one local Spark session and helpers to build small table folders."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from tidepool.session import build_session
    s = build_session("local[4]", app_name="tidepool-tests", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def table_dir(spark):
    """Write small DataFrames as ``<name>.parquet`` files into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="tidepool-tables-")

    def write(**frames):
        for name, df in frames.items():
            df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
        return folder
    return write
