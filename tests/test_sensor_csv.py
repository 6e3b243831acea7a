"""Sensor CSV jobs against their reference SQL, and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sensorcast.sources import sensor_csv as S
from tests.compare import assert_same, duck


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (S.sensor_daily_labels, S.SENSOR_DAILY_LABELS_SQL),
        (S.sensor_file_status, S.SENSOR_FILE_STATUS_SQL),
        (S.sensor_line_quarantine, S.SENSOR_LINE_QUARANTINE_SQL),
    ],
)
def test_sensor_jobs_match_sql(spark, source, job, sql):
    assert_same(job(spark, source), duck(source), sql)


def _stations(spark, rows):
    from sensorcast.schemas import STATIONS

    return spark.createDataFrame(rows, STATIONS)


def _lines(spark, files):
    from sensorcast.schemas import LINES

    rows, line_id = [], 0
    for path, texts in files.items():
        for no, text in enumerate(texts):
            rows.append((line_id, path, no, text))
            line_id += 1
    return spark.createDataFrame(rows, LINES)


def test_aliases_order_and_bad_bytes(spark):
    stations = _stations(
        spark,
        [
            ("a", "X", 0.0, 0.0, "UTC", "f1.csv", None, None),
            ("b", "X", 0.0, 0.0, "UTC", "f2.csv", None, None),
            ("c", "X", 0.0, 0.0, "UTC", "f3.csv", None, None),
            ("d", "X", 0.0, 0.0, "UTC", None, None, None),
        ],
    )
    lines = _lines(
        spark,
        {
            "f1.csv": ["date, PM2.5", "2025-11-01,6�6", "2025-11-01T01:00:00+08:00,10", "2025-02-30,5", "junk,7", ""],
            "f2.csv": ['site,PM2_5,Time', '"Rd, X",20,2025/11/1 4:00', '"Rd, X",-,2025-11-01', '"Rd, X",NaN,2025-11-02'],
            "f3.csv": ["time,no2", "2025-11-01,3"],
        },
    )
    labels = {r.station_id: (r.date, r.pm2_5) for r in S.daily_labels(stations, lines).collect()}
    assert labels == {"a": (dt.date(2025, 11, 1), 38.0), "b": (dt.date(2025, 11, 1), 20.0)}
    status = {r.station_id: r.status for r in S.station_sources(stations, lines).collect()}
    assert status == {"a": "ok", "b": "ok", "c": "failed", "d": "no_source"}
    reasons = sorted(r.reason for r in S.classified_lines(stations, lines).where("reason is not null").collect())
    assert reasons == ["bad_time", "bad_time", "bad_value", "bad_value", "blank"]


def test_salting_a_hot_file_changes_no_label(spark, data_root):
    from pyspark.sql import functions as F

    from sensorcast.session import read_table

    source = os.path.join(data_root, "sf0.01")
    stations = read_table(spark, source, "stations")
    lines = read_table(spark, source, "sensor_lines")
    plain = S.daily_labels(stations, lines)
    salted = S.daily_labels(stations, lines, salts=100)
    rounded = [F.col(c) for c in ("city", "station_id", "date")] + [F.round("pm2_5", 9).alias("pm2_5")]
    assert sorted(plain.select(*rounded).collect()) == sorted(salted.select(*rounded).collect())


def test_long_quoted_field_and_impossible_clock_times(spark):
    from sensorcast.functions.scalars import csv_fields, parse_sensor_day

    long = 'x""' * 70_000
    rows = [(f'a,"{long}",b', "2026-01-03 25:61"), ('"open,b', "2026-01-03 23:59"), (",", "2026-01-03 4:60")]
    frame = spark.createDataFrame(rows, "line string, time string")
    got = frame.select(csv_fields(frame.line).alias("f"), parse_sensor_day(frame.time).alias("d")).collect()
    assert [r.f for r in got] == [["a", long.replace('""', '"'), "b"], ['"open', "b"], ["", ""]]
    assert [r.d for r in got] == [None, dt.date(2026, 1, 3), None]
