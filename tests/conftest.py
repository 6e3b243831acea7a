"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sensorcast-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sensorcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def copied(tmp_path):
    """Copies a folder of landed tables to a fresh, writable one, so stored batches start empty."""

    def copy(source: str) -> str:
        folder = tempfile.mkdtemp(dir=tmp_path)
        for name in os.listdir(source):
            # Only the contents: the given tables may be read-only.
            shutil.copyfile(os.path.join(source, name), os.path.join(folder, name))
        return folder

    return copy
