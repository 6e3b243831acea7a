"""Per-station forests: quality, persistence, partition independence and edge cases."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorcast.operators.forest import fit_grouped, score_grouped
from sensorcast.operators.series import add_row_lags
from sensorcast.plans import models as M
from sensorcast.plans import training
from sensorcast.schemas import FEATURES, LABEL_STORE, FEATURE_STORE


@pytest.fixture(scope="module")
def source(data_root):
    folder = tempfile.mkdtemp(prefix="sensorcast-src-")
    for name in os.listdir(os.path.join(data_root, "sf0.01")):
        shutil.copy(os.path.join(data_root, "sf0.01", name), folder)
    return folder


def test_holdout_beats_training_mean_and_stays_in_range(spark, source):
    report = M.train_station_forests(spark, source)
    frame = training.training_set(spark, source)
    means = frame.where("is_train").groupBy("station_id").agg(
        F.avg("pm2_5").alias("m"), F.min("pm2_5").alias("lo"), F.max("pm2_5").alias("hi")
    )
    naive = (
        frame.where(~F.col("is_train"))
        .join(means, "station_id")
        .groupBy("station_id")
        .agg(F.avg(F.abs(F.col("pm2_5") - F.col("m"))).alias("naive"))
    )
    joined = report.join(naive, "station_id").collect()
    assert joined, "no station was trained"
    mean_mae = sum(r.mae for r in joined) / len(joined)
    mean_naive = sum(r.naive for r in joined) / len(joined)
    assert mean_mae < mean_naive
    assert all(r.feats == 16 for r in joined)

    scored = M.score_stations(spark, source).join(means, "station_id").where(F.col("pm2_5_pred").isNotNull())
    outside = scored.where((F.col("pm2_5_pred") < F.col("lo") - 1e-9) | (F.col("pm2_5_pred") > F.col("hi") + 1e-9))
    assert outside.count() == 0


def test_saved_models_predict_the_same_after_loading(spark, source):
    first = {(r.station_id, r.date): r.pm2_5_pred for r in M.score_stations(spark, source).collect()}
    index, trees = M.model_store(spark, source).load(M.BASELINE)
    rows = training.training_set(spark, source)
    again = score_grouped(rows, trees, index, ["city", "station_id", "date"]).collect()
    for r in again:
        if (r.station_id, r.date) in first and first[(r.station_id, r.date)] is not None:
            assert r.pm2_5_pred == pytest.approx(first[(r.station_id, r.date)], abs=1e-12)


def test_fits_do_not_depend_on_partitioning_or_order(spark, source):
    train = training.training_set(spark, source).where("is_train")
    one = fit_grouped(train, FEATURES, "pm2_5", trees=20, seed=42)
    shuffled = train.repartition(5).orderBy(F.rand(1))
    two = fit_grouped(shuffled, FEATURES, "pm2_5", trees=20, seed=42)
    def key(r):
        return (r.station_id, r.tree)

    a = sorted(one.collect(), key=key)
    b = sorted(two.collect(), key=key)
    assert [tuple(x) for x in a] == [tuple(x) for x in b]


def _store_rows(spark, n_days: int, station: str = "s1"):
    """A made-up station with n_days complete days and a learnable label."""
    start = dt.date(2026, 1, 1)
    written = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    feats, labs = [], []
    for i in range(n_days):
        day = start + dt.timedelta(days=i)
        values = [float(i % 7 + k) for k in range(len(FEATURES))]
        feats.append(("C", station, day, *values, 1, written))
        labs.append(("C", station, day, float(2 * (i % 7)), 1, written))
    return spark.createDataFrame(feats, FEATURE_STORE), spark.createDataFrame(labs, LABEL_STORE)


@pytest.mark.parametrize("n, trains", [(12, False), (13, True), (15, True)])
def test_row_thresholds(spark, n, trains):
    features, labels = _store_rows(spark, n)
    frame = training.joined_frame(labels, features)
    row = training.eligibility(frame, add_row_lags(frame)).collect()[0]
    assert row.can_train is trains
    assert row.can_compare is (n >= 15)


def test_lags_bridge_missing_days(spark):
    rows = [("C", "s1", dt.date(2026, 1, d), float(d)) for d in (1, 2, 5, 6)]
    rows += [("C", "s2", dt.date(2026, 1, d), float(100 + d)) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "city string, station_id string, date date, pm2_5 double")
    out = add_row_lags(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.station_id, r.date, r.pm2_5_lag1, r.pm2_5_lag2, r.pm2_5_lag3) == ("s1", dt.date(2026, 1, 6), 5.0, 2.0, 1.0)


def test_window_edges(spark):
    as_of = dt.date(2026, 4, 15)
    written = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    offsets = [-15, -14, 0, 9, 10]
    feats = [("C", "s1", as_of + dt.timedelta(days=o), *([1.0] * 16), 1, written) for o in offsets]
    labs = [("C", "s1", as_of + dt.timedelta(days=o), 5.0, 1, written) for o in offsets]
    window = M.current_window(spark.createDataFrame(feats, FEATURE_STORE), as_of)
    assert sorted(r.days_from_as_of for r in window.collect()) == [-14, 0, 9]
    truth = M.truth_rows(spark.createDataFrame(labs, LABEL_STORE), as_of)
    assert [r.date for r in truth.collect()] == [as_of - dt.timedelta(days=14)]


def test_forecast_report_flags(spark, source):
    report = {r.station_id: r for r in M.forecast_report(spark, source).collect()}
    assert report
    for r in report.values():
        assert r.missing_features == []
        assert r.empty_window == (r.window_rows == 0)


def test_absent_feature_list_loads_as_empty(spark):
    store = M.ModelStore(spark, tempfile.mkdtemp(prefix="sensorcast-models-"))
    index = spark.createDataFrame([("s1", "rf", None, False, 10)], "station_id string, variant string, features array<string>, uses_lag boolean, train_rows long")
    trees = spark.createDataFrame([], "station_id string, tree int")
    store.save("rf", trees, lambda _: index)
    loaded, _ = store.load("rf")
    assert loaded.collect()[0].features == []


def test_lag_report_skips_explain_every_uncompared_station(spark, source):
    skips = {r.station_id: r.reason for r in M.lag_report_skips(spark, source).collect()}
    compared = {r.station_id for r in M.lag_report(spark, source).collect()}
    everyone = {r.station_id for r in training.training_set(spark, source).select("station_id").distinct().collect()}
    assert compared | set(skips) == everyone
    assert not compared & set(skips)


def test_report_csv_has_the_published_headers(spark, source):
    path = os.path.join(tempfile.mkdtemp(prefix="sensorcast-report-"), "report")
    assert M.write_report(M.lag_report(spark, source), path)
    back = spark.read.option("header", True).csv(path)
    assert "delta80(MAE_lag-base)" in back.columns and "delta14(MAE_lag-base)" in back.columns
    empty = M.lag_report(spark, source).limit(0)
    assert not M.write_report(empty, path + "-empty")


def test_an_empty_join_stops_training(spark):
    features, labels = _store_rows(spark, 20)
    folder = tempfile.mkdtemp(prefix="sensorcast-src-")
    features.write.parquet(os.path.join(folder, "weather_daily_store.parquet"))
    labels.where("false").write.parquet(os.path.join(folder, "pm25_daily_store.parquet"))
    with pytest.raises(ValueError):
        M.train_station_forests(spark, folder)
