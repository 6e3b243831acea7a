"""Stored batches, fits and settings stay readable when a job runs again."""

import datetime as dt

from sensorcast.plans.models import ModelStore, write_predictions
from sensorcast.session import recorded, stored_columns
from sensorcast.sources.stores import FeatureTable


def test_result_read_before_a_replay_stays_readable(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path), "readings", 1, ["station_id"], "date").ensure()
    rows = spark.createDataFrame([("s1", dt.date(2026, 1, 1), 4.0)], "station_id string, date date, pm2_5 double")
    assert table.upsert(rows, 1, dt.datetime(2026, 1, 2))
    before = table.stored()
    assert table.upsert(rows, 1, dt.datetime(2026, 1, 3))
    assert [r.pm2_5 for r in before.collect()] == [4.0]
    assert table.stored().count() == 1


def test_rows_landed_between_two_runs_are_stored(spark, tmp_path):
    now = dt.datetime(2026, 1, 2)
    table = FeatureTable(spark, str(tmp_path), "readings", 1, ["station_id"], "date").ensure()
    schema = "station_id string, date date, pm2_5 double"
    first, second = ("s1", dt.date(2026, 1, 1), 4.0), ("s2", dt.date(2026, 1, 1), 5.0)
    ids = []
    for rows in ([first], [first], [first, second], [(*first[:2], 6.0), second], [(*first[:2], None), second]):
        batch = spark.createDataFrame(rows, schema)
        ids.append(table.append(batch, now))
        assert {(r.station_id, r.date, r.pm2_5) for r in table.current(["pm2_5"]).collect()} == set(rows)
    assert ids == [0, 0, 1, 2, 3]
    assert table.append(batch.where("false"), now) is None


def test_refit_keeps_the_files_of_the_earlier_fit(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    trees = spark.createDataFrame([("s1", 0)], "station_id string, tree int")
    index = spark.createDataFrame([("s1", ["wind"])], "station_id string, features array<string>")
    _, earlier = store.save("rf", trees, lambda _: index)
    store.save("rf", trees.union(trees), lambda _: index)
    assert earlier.count() == 1
    assert ModelStore(spark, str(tmp_path)).load("rf")[1].count() == 2


def test_first_settings_are_kept(spark, tmp_path):
    folder = str(tmp_path / "view")
    assert recorded(spark, folder, {"labels": ["pm2_5"]}) == {"labels": ["pm2_5"]}
    assert recorded(spark, folder, {"labels": ["pm10"]}) == {"labels": ["pm2_5"]}


def test_columns_come_from_the_files(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "weather_daily_store.parquet"))
    assert stored_columns(spark, str(tmp_path), "weather_daily_store") == ["id"]


def test_predictions_of_an_earlier_run_stay_readable(spark, tmp_path):
    columns = "date date, pm2_5_pred double, pm2_5_true double, city string, station_id string"
    rows = [(dt.date(2026, 1, d), float(d), None, "C", s) for d in (2, 1) for s in ("a", "b")]
    first = write_predictions(spark.createDataFrame(rows, columns), str(tmp_path))
    second = write_predictions(spark.createDataFrame(rows[:2], columns), str(tmp_path))
    assert sorted(map(tuple, first.select("date", "pm2_5_pred", "pm2_5_true", "city", "station_id").collect())) == sorted(rows)
    assert second.count() == 2
