"""Backfill and daily-increment jobs against their reference SQL; replays change nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from sensorcast.plans import ingest
from sensorcast.sources import stations
from tests.compare import assert_same, duck, rows_of_spark


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture()
def private_source(source, copied):
    return copied(source)


@pytest.mark.parametrize(
    "job, sql",
    [
        (stations.station_registry, stations.STATION_REGISTRY_SQL),
        (ingest.backfill_window, ingest.BACKFILL_WINDOW_SQL),
        (ingest.request_plan, ingest.REQUEST_PLAN_SQL),
        (ingest.daily_feature_rollup, ingest.DAILY_FEATURE_ROLLUP_SQL),
    ],
)
def test_ingest_reads_match_sql(spark, source, job, sql):
    assert_same(job(spark, source), duck(source), sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.backfill_feature_tables, ingest.BACKFILL_FEATURE_TABLES_SQL),
        (ingest.upsert_daily_features, ingest.UPSERT_DAILY_FEATURES_SQL),
        (ingest.upsert_daily_labels, ingest.UPSERT_DAILY_LABELS_SQL),
        (ingest.daily_increment, ingest.DAILY_INCREMENT_SQL),
    ],
)
def test_writes_match_sql_and_replay_is_noop(spark, private_source, job, sql):
    first = job(spark, private_source)
    assert_same(first, duck(private_source), sql)
    before = rows_of_spark(first, first.columns)
    again = job(spark, private_source)
    assert rows_of_spark(again, again.columns) == before


def test_daily_run_rejects_are_current_or_daily(spark, source):
    out = ingest.daily_run_rejects(spark, source).collect()
    assert {r.feed for r in out} <= {"current", "daily"}
    assert {r.reason for r in out} <= {"status", "no_value", "no_daily"}


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.backfill_feature_tables, ingest.BACKFILL_FEATURE_TABLES_SQL),
        (ingest.upsert_daily_features, ingest.UPSERT_DAILY_FEATURES_SQL),
        (ingest.daily_increment, ingest.DAILY_INCREMENT_SQL),
    ],
)
def test_a_later_run_takes_what_has_landed_since(spark, data_root, copied, job, sql):
    landed = copied(f"{data_root}/sf0.001")
    payloads = pq.read_table(f"{landed}/payloads.parquet")
    pq.write_table(payloads.slice(0, payloads.num_rows // 2), f"{landed}/payloads.parquet")
    early = job(spark, landed)
    early = rows_of_spark(early, early.columns)
    pq.write_table(payloads, f"{landed}/payloads.parquet")
    late = job(spark, landed)
    assert rows_of_spark(late, late.columns) != early
    assert_same(late, duck(landed), sql)
