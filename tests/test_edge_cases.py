"""Hand-made edge cases of the ingest operators (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from sensorcast.plans import ingest
from sensorcast.schemas import PAYLOADS, STATIONS
from sensorcast.sources import payloads as P

NOW = dt.datetime(2026, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def _stations(spark, ids):
    return spark.createDataFrame([(i, "C", 0.0, 0.0, "UTC", None, None, None) for i in ids], STATIONS)


def test_backfill_window_bounds(spark):
    today = dt.date(2026, 5, 1)
    latest = {"d3": today - dt.timedelta(days=3), "d30": today - dt.timedelta(days=30),
              "d500": today - dt.timedelta(days=500), "future": today + dt.timedelta(days=5)}
    labels = spark.createDataFrame([(k, v) for k, v in latest.items()], "station_id string, date date")
    out = {r.station_id: r.past_days for r in ingest.past_days(labels, _stations(spark, [*latest, "none"]), NOW).collect()}
    assert out == {"d3": 14, "d30": 31, "d500": 360, "future": 14, "none": 14}


def test_rollup_all_null_day_and_wind_mean(spark):
    cols = "run_id long, station_id string, time timestamp_ntz, " + ", ".join(f"{v} double" for v in P.HOURLY_VARIABLES)
    blank = [None] * len(P.HOURLY_VARIABLES)

    def hour(day, h, **values):
        row = list(blank)
        for name, v in values.items():
            row[P.HOURLY_VARIABLES.index(name)] = v
        return (1, "s", dt.datetime(2026, 1, day, h), *row)

    rows = [
        hour(1, 0),
        hour(1, 1),
        hour(2, 0, wind_direction_10m=350.0, pm2_5=10.0),
        hour(2, 1, wind_direction_10m=10.0, pm2_5=20.0),
    ]
    hours = spark.createDataFrame(rows, cols)
    days = {r.date.day: r for r in ingest.rollup_days(hours, _stations(spark, ["s"])).collect()}
    assert days[1].pm2_5_mean is None and days[1].precipitation_sum == 0.0
    assert days[2].wind_direction_10m_mean == 180.0
    assert (days[2].pm2_5_mean, days[2].pm2_5_max) == (15.0, 20.0)


def _payload(pid, run, feed, attempt, body):
    return (pid, run, "s", 1, feed, attempt, dt.datetime(2026, 4, 1, 0, attempt, tzinfo=dt.timezone.utc), json.dumps(body))


def test_attempt_fallback_and_rejects(spark):
    failed = {"error": True, "reason": "made up"}
    hourly = {"hourly": {"time": ["2026-04-01T00:00"], "pm2_5": [5.0]}}
    rows = [
        _payload(1, 10, "air", 1, failed),
        _payload(2, 10, "air", 2, failed),
        _payload(3, 10, "air", 3, hourly),
        _payload(3, 10, "air", 3, hourly),
        _payload(4, 11, "air", 1, failed),
        _payload(5, 11, "air", 2, failed),
        _payload(6, 11, "air", 3, failed),
        _payload(7, 12, "current", 1, {"status": "error", "data": "Unknown station"}),
        _payload(8, 13, "current", 1, {"status": "ok", "data": {"iaqi": {}, "time": {"s": "2026-04-01 00:00:00"}}}),
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    chosen = {r.run_id: (r.attempt, r.reduced) for r in P.choose_first_valid(df).collect()}
    assert chosen == {10: (3, True)}
    rejects = {r.run_id: (r.reason, r.attempts) for r in P.reject_requests(df).collect()}
    assert rejects == {11: ("no_hourly", 3), 12: ("status", 1), 13: ("no_value", 1)}
    hours = P.hourly_rows(df).collect()
    assert len(hours) == 1 and hours[0].pm2_5 == 5.0 and hours[0].pm10 is None
