"""Prediction-file readers and dashboard figures against their reference SQL, plus golden values."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sensorcast.plans import dashboard as D
from sensorcast.schemas import LINES, STATIONS
from sensorcast.sources import prediction_files as PF
from tests.compare import assert_same, duck


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (PF.parse_prediction_files, PF.PARSE_PREDICTION_FILES_SQL),
        (PF.prediction_file_status, PF.PREDICTION_FILE_STATUS_SQL),
        (D.split_horizon, D.SPLIT_HORIZON_SQL),
        (D.horizon_counts, D.HORIZON_COUNTS_SQL),
        (D.hindcast_mae, D.HINDCAST_MAE_SQL),
        (D.forecast_head, D.FORECAST_HEAD_SQL),
        (D.hindcast_tail, D.HINDCAST_TAIL_SQL),
        (D.aqi_band_counts, D.AQI_BAND_COUNTS_SQL),
        (D.station_dashboard_summary, D.STATION_DASHBOARD_SUMMARY_SQL),
        (D.chart_series, D.CHART_SERIES_SQL),
        (D.format_summary, D.FORMAT_SUMMARY_SQL),
    ],
)
def test_dashboard_jobs_match_sql(spark, source, job, sql):
    assert_same(job(spark, source), duck(source), sql)


# One published hindcast-plus-forecast series (21 days from 2025-11-01) of a station.
GOLDEN_PRED = [
    77.125, 80.07, 81.3425, 69.6875, 51.04, 52.98, 49.95, 55.94, 74.91, 52.72, 66.46,
    55.4075, 53.3175, 72.0375, 77.01, 78.445, 79.0425, 59.24, 53.755, 71.9425, 71.8525,
]
GOLDEN_TRUE = [76, 82, 87, 65, 47, 54, 48, 56, 76, 52, 50, 65, 51, 45] + [None] * 7


def _golden_lines(spark, crlf=False):
    end = "\r" if crlf else ""
    texts = ["date,pm2_5_pred,pm2_5_true,city,station_id" + end]
    for i, (p, t) in enumerate(zip(GOLDEN_PRED, GOLDEN_TRUE)):
        day = dt.date(2025, 11, 1) + dt.timedelta(days=i)
        texts.append(f"{day},{p},{'' if t is None else t},Hong Kong,st-a{end}")
    rows = [(i, "outputs/st-a_predictions.csv", i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINES)


def _one_station(spark):
    return spark.createDataFrame([("st-a", "HK", 0.0, 0.0, "Asia/Hong_Kong", None, None, None),
                                  ("st-b", "HK", 0.0, 0.0, "Asia/Hong_Kong", None, None, None)], STATIONS)


@pytest.mark.parametrize("crlf", [False, True])
def test_golden_summary(spark, crlf):
    rows = PF.parse_predictions(_golden_lines(spark, crlf))
    out = {r.station_id: r for r in D.summarize(_one_station(spark), rows, dt.date(2025, 11, 15)).collect()}
    assert round(out["st-a"].mae, 6) == 5.549107
    assert round(out["st-a"].next7_mean, 6) == 70.183929
    assert out["st-a"].tmr == 78.445
    assert out["st-b"].mae is None and out["st-b"].next7_mean is None and out["st-b"].tmr is None


def test_golden_chart_and_bands(spark):
    rows = PF.parse_predictions(_golden_lines(spark))
    chart = D.chart_rows(rows, dt.date(2025, 11, 15)).collect()
    assert sum(1 for r in chart if r.series == "pred") == 21
    assert sum(1 for r in chart if r.series == "true") == 14
    bands = {}
    for r in chart:
        if r.series == "pred":
            bands[r.band] = bands.get(r.band, 0) + 1
    assert bands == {"Good": 1, "Moderate": 20}


def test_band_edges(spark):
    from pyspark.sql import functions as F

    from sensorcast.functions.scalars import aqi_band

    df = spark.createDataFrame([(49.95,), (50.0,), (300.0,), (500.0,), (501.0,), (-1.0,)], "v double")
    got = [r.b for r in df.select(aqi_band(F.col("v")).alias("b")).collect()]
    assert got == ["Good", "Moderate", "Hazardous", "Hazardous", None, None]


def test_missing_tomorrow_reaches_further(spark):
    texts = ["date,pm2_5_pred"] + [f"2025-11-{d:02d},{d}" for d in (15, 17, 18, 19, 20, 21, 22, 23)]
    lines = spark.createDataFrame([(i, "outputs/st-a_predictions.csv", i, t) for i, t in enumerate(texts)], LINES)
    out = D.summarize(_one_station(spark), PF.parse_predictions(lines), dt.date(2025, 11, 15)).collect()
    row = [r for r in out if r.station_id == "st-a"][0]
    assert row.tmr is None
    assert row.next7_mean == pytest.approx((15 + 17 + 18 + 19 + 20 + 21 + 22) / 7)
    assert row.mae is None


def test_line_order_follows_line_numbers_not_ids(spark):
    # A file whose line ids run against its line numbers; repeated dates keep the lowest line number.
    texts = ["date,pm2_5_pred", "2025-11-16,10", "2025-11-16,20", "2025-11-15,30"]
    rows = [(100 - i, "outputs/st-a_predictions.csv", i, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, LINES)
    parsed = PF.parse_predictions(lines)
    out = [r for r in D.summarize(_one_station(spark), parsed, dt.date(2025, 11, 15)).collect() if r.station_id == "st-a"][0]
    assert out.tmr == 10.0
    chart = {(r.series, r.date): r.value for r in D.chart_rows(parsed, dt.date(2025, 11, 15)).collect()}
    assert chart[("pred", dt.date(2025, 11, 16))] == 10.0
