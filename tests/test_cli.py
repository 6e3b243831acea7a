"""The command-line runner writes a job's result, and knows every job."""

from __future__ import annotations

import os
import tempfile

from sensorcast.__main__ import main
from sensorcast.jobs import JOBS


def test_runner_writes_a_job_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="sensorcast-cli-"), "registry")
    assert main(["station_registry", os.path.join(data_root, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(os.path.join(data_root, "sf0.001", "stations.parquet")).count()


def test_jobs_take_spark_and_source():
    for name, job in JOBS.items():
        assert job.__code__.co_varnames[:2] == ("spark", "source"), name
