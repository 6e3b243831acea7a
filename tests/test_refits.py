"""Refits in hindsight, training with live readings, the shared forest, and alerts from a stream."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from sensorcast.plans.ingest import daily_increment
from sensorcast.plans.training import complete_frame, training_set
from sensorcast.streaming.alerts import BAND_CHANGE_ALERTS_SQL, band_change_alerts, follow_readings, stream_alerts
from tests.compare import assert_same, duck


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_alerts_do_not_depend_on_arrival(spark, source, tmp_path):
    assert_same(band_change_alerts(spark, source), duck(source), BAND_CHANGE_ALERTS_SQL)
    table = pq.read_table(f"{source}/payloads.parquet")
    table = table.take(list(reversed(range(table.num_rows))))
    landing, root, half = tmp_path / "landing", str(tmp_path / "alerts"), table.num_rows // 2
    landing.mkdir()
    for k, part in enumerate([table.slice(0, half), table.slice(half // 2)]):
        pq.write_table(part.slice(0, part.num_rows // 2), landing / f"{k}a.parquet")
        pq.write_table(part.slice(part.num_rows // 2), landing / f"{k}b.parquet")
        follow_readings(spark, str(landing), root, files_per_trigger=1)
    assert_same(stream_alerts(spark, root), duck(source), BAND_CHANGE_ALERTS_SQL)
