"""From a backfill to new models and fresh forecasts, against SQL, plain arithmetic and replays."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorcast.plans import models, renewal
from sensorcast.plans.ingest import DEFAULT_NOW, feature_store_v2, label_store_v2
from sensorcast.sources.stores import COMPACT_STORES_SQL, compact_stores, current_feature_rows, current_label_rows, landed_store
from tests.compare import assert_same, duck, rows_of_spark


def _stored(spark, source):
    return [rows_of_spark(t.history(), t.history().columns) for t in (feature_store_v2(spark, source), label_store_v2(spark, source))]


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_root, copied):
    return copied(f"{data_root}/{request.param}")


def test_nothing_to_train_stops_the_run(spark, data_root, copied):
    import pyarrow.parquet as pq

    folder = copied(f"{data_root}/sf0.001")
    for name in ("sensor_lines", "pm25_daily_store"):
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet").slice(0, 0), f"{folder}/{name}.parquet")
    with pytest.raises(ValueError, match="nothing to train"):
        renewal.retrain_after_backfill(spark, folder)


def test_newer_data_does_not_hide_an_older_fit(spark, tmp_path):
    trees = spark.createDataFrame([("s1", 0)], "station_id string, tree int")
    index = spark.createDataFrame([("s1", ["wind"])], "station_id string, features array<string>")
    day = lambda d: dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc)
    store = lambda d: models.ModelStore(spark, str(tmp_path), int(day(d).timestamp() * 1e6), f"state{d}")
    store(2).save("rf", trees, lambda _: index)
    store(5).save("rf", trees.union(trees), lambda _: index)
    assert not store(7).exists("rf")
    assert store(7).load_before("rf", day(7))[1].count() == 2
    assert store(7).load_before("rf", day(5))[1].count() == 1
    assert store(7).load_before("rf", day(2)) is None


def test_compacted_stores_hold_the_current_rows(spark, source):
    fresh = {read: rows_of_spark(read(spark, source), read(spark, source).columns) for read in (current_feature_rows, current_label_rows)}
    earlier = landed_store(spark, source, "pm25_daily_store").stored()
    out = compact_stores(spark, source)
    assert_same(out, duck(source), COMPACT_STORES_SQL)
    for read, rows in fresh.items():
        assert rows_of_spark(read(spark, source), read(spark, source).columns) == rows
    table = landed_store(spark, source, "pm25_daily_store")
    assert table.stored().count() == len(fresh[current_label_rows]) <= earlier.count()
    snapshot = table._snapshot().folder
    assert_same(compact_stores(spark, source), duck(source), COMPACT_STORES_SQL)
    assert table._snapshot().folder == snapshot

    # A later batch wins over the compacted rows, and the next snapshot starts from the last.
    row = current_label_rows(spark, source).where("pm2_5 is not null").limit(1)
    table.append(row.selectExpr("city", "station_id", "date", "pm2_5 + 1 as pm2_5"), DEFAULT_NOW)
    key, old = ["city", "station_id", "date"], row.first()
    find = lambda: [r for r in current_label_rows(spark, source).collect() if [r[k] for k in key] == [old[k] for k in key]]
    assert [r.pm2_5 for r in find()] == [old.pm2_5 + 1]
    counted = table.compact().agg({"stored_rows": "sum", "current_rows": "sum"}).first().asDict()
    assert counted["sum(stored_rows)"] == table.history().count()
    assert counted["sum(current_rows)"] == len(fresh[current_label_rows]) == table.stored().count()
    assert [r.pm2_5 for r in find()] == [old.pm2_5 + 1]


def test_failed_compaction_leaves_the_old_state_in_use(spark, source, monkeypatch):
    table = landed_store(spark, source, "pm25_daily_store")
    before = rows_of_spark(current_label_rows(spark, source), current_label_rows(spark, source).columns)
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *_, **__: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        table.compact()
    monkeypatch.undo()
    assert table._snapshot() is None
    assert rows_of_spark(current_label_rows(spark, source), current_label_rows(spark, source).columns) == before
