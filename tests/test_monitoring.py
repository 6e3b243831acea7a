"""Model monitoring and stepwise forecasts against SQL and plain loops over single rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import fmean
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from sensorcast.operators.forest import predict_forest
from sensorcast.plans import ingest, models, monitoring
from sensorcast.plans.training import training_set
from sensorcast.schemas import FEATURES
from sensorcast.session import read_table
from sensorcast.sources import sensor_csv
from tests.compare import assert_same, duck


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def _forests(models_):
    """A plain function from a station and its row to the prediction, one tree after the other."""
    trees = defaultdict(list)
    for r in models_[1].orderBy("tree").collect():
        trees[r.station_id].append({c: np.array(r[c]) for c in ("feature", "threshold", "left", "value")})
    names = {r.station_id: r.features for r in models_[0].collect()}
    return names, lambda station, row: float(predict_forest(trees[station], np.array([[row[f] for f in names[station]]], float))[0])


def test_error_by_lead_equals_a_loop_over_batches(spark, source):
    out = monitoring.forecast_error_by_lead(spark, source)
    assert_same(out, duck(source), monitoring.FORECAST_LEADS_SQL, ["lead", "days", "stations"])
    names, predict = _forests(models.baseline_models(spark, source))
    zones = {r.station_id: ZoneInfo(r.timezone) for r in read_table(spark, source, "stations").collect()}
    last = {}
    for r in training_set(spark, source).where("is_train").collect():
        last[r.station_id] = max(r.date, last.get(r.station_id, r.date))
    truth = {(r.city, r.station_id, r.date): r.pm2_5 for r in models.current_label_rows(spark, source).collect()}
    errors, seen = defaultdict(list), set()
    rows = read_table(spark, source, "weather_daily_store").selectExpr("*", "unix_micros(written_at) as us").collect()
    for r in rows:
        label = truth.get((r.city, r.station_id, r.date))
        issue = (r.station_id, r.date, r.batch_id)
        if issue in seen or label is None or r.station_id not in names or r.date <= last[r.station_id]:
            continue
        seen.add(issue)
        lead = (r.date - datetime.fromtimestamp(r.us / 1e6, timezone.utc).astimezone(zones[r.station_id]).date()).days
        if lead >= 0 and all(r[f] is not None and not math.isnan(r[f]) for f in FEATURES):
            errors[lead].append(abs(label - predict(r.station_id, r)))
    assert {r.lead: r.mae for r in out.collect()} == {k: pytest.approx(fmean(v)) for k, v in errors.items()}


@pytest.mark.parametrize(
    "job, sql",
    [(ingest.refetch_ranges, ingest.REFETCH_RANGES_SQL), (sensor_csv.sensor_site_spread, sensor_csv.SENSOR_SITE_SPREAD_SQL)],
)
def test_data_checks_match_sql(spark, source, job, sql):
    assert_same(job(spark, source), duck(source), sql)


def test_ranges_end_at_covered_days_and_gaps(spark):
    day = lambda d: date(2026, 3, d)
    labels = [("X", "s", day(d), 1.0) for d in (1, 2, 3, 5, 6, 8)] + [("x", "s", day(2), 2.0), ("X", "s", day(9), None)]
    full, holed = [1.0] * len(FEATURES), [None, *[1.0] * (len(FEATURES) - 1)]
    features = [("y", "s", day(3), *full), ("y", "s", day(6), *holed), ("y", "S", day(1), *full)]
    columns = "city string, station_id string, date date, "
    found = ingest.missing_ranges(
        spark.createDataFrame(labels, columns + "pm2_5 double"),
        spark.createDataFrame(features, columns + ", ".join(f"{f} double" for f in FEATURES)),
    )
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == [("s", day(1), day(2), 2, 2), ("s", day(5), day(6), 2, 1), ("s", day(8), day(8), 1, 1)]


def test_spread_of_units_with_ties_and_mixed_names(spark):
    from sensorcast.schemas import LINES, STATIONS

    stations = spark.createDataFrame([("a", "X", 0.0, 0.0, "UTC", "a.csv", None, None)], STATIONS)
    texts = ["time, Unit ,pm25", "2026-03-01 07:10:00, B ,4", "2026-03-01T07:50+02:00,b,8", "2026/3/1 7:00,B,6", "2026-03-01 07:00,A,5"]
    texts += ["2026-03-01 07:00,,99", "2026-03-01,A,99", "2026-03-01 23:59,c,1", "2026-03-01 07:00,D,8", "junk,A,99", ""]
    lines = spark.createDataFrame([(i, "a.csv", i, t) for i, t in enumerate(texts)], LINES)
    rows = sorted(tuple(r)[2:] for r in sensor_csv.site_spread(stations, lines).collect())
    assert rows == [(1, 1, 1.0, 1.0, 1.0, 0.0, "c", "c"), (5, 4, 5.0, 8.0, 6.5, 3.0, "A", "D")]
