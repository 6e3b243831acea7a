"""Backfill and daily increment: from landed feeds and sensor files to stored daily tables.

The backfill turns hourly air and weather responses into 16 daily features
per station and day (version 2) and sensor CSVs into daily labels; the daily
increment turns live readings and daily weather into the version-1 tables.
Both append one batch per run and resolve the newest row per key on read, so
re-running a run with the same clock changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.scalars import local_day, station_today
from sensorcast.operators.latest import latest_per_key
from sensorcast.schemas import (
    AIR_VARIABLES,
    DAILY_WEATHER_VARIABLES,
    FEATURE_STORE,
    FEATURES,
    HOURLY_VARIABLES,
    LABEL,
    LABEL_STORE,
    LABELS_V1,
    WEATHER_V1,
    WEATHER_VARIABLES,
)
from sensorcast.session import read_table
from sensorcast.sources import payloads as P
from sensorcast.sources.sensor_csv import SENSOR_BASE_SQL, daily_labels, station_sources
from sensorcast.sources.stores import (
    CURRENT_FEATURE_ROWS_SQL,
    CURRENT_LABEL_ROWS_SQL,
    FeatureTable,
    current_feature_rows,
    current_label_rows,
    feature_table,
    landed_store,
)

DEFAULT_NOW = dt.datetime(2026, 5, 1, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = dt.date(2026, 5, 1)

# Window sizing of the backfill (days): default and upper bound.
DEFAULT_PAST_DAYS = 14
MAX_PAST_DAYS = 360
FORECAST_DAYS = 7


def past_days(labels: DataFrame, stations: DataFrame, now: dt.datetime) -> DataFrame:
    """Backfill length per station so features reach its latest label, within [14, 360] days."""
    latest = labels.groupBy("station_id").agg(F.max("date").alias("latest_label"))
    joined = stations.select("station_id", "timezone").join(latest, "station_id", "left")
    today = station_today(now, F.col("timezone"))
    since = F.datediff(today, F.col("latest_label")) + 1
    bounded = F.greatest(F.lit(DEFAULT_PAST_DAYS), F.least(F.lit(MAX_PAST_DAYS), F.greatest(F.lit(0), since)))
    days = F.when(F.col("latest_label").isNull(), F.lit(DEFAULT_PAST_DAYS)).otherwise(bounded)
    return joined.select("station_id", "latest_label", days.cast("int").alias("past_days"))


def backfill_window(spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Backfill length per station, from the latest label read from its sensor file."""
    stations = read_table(spark, source, "stations")
    labels = daily_labels(stations, read_table(spark, source, "sensor_lines"))
    return past_days(labels, stations, now)


def plan_requests(stations: DataFrame, windows: DataFrame, as_of: dt.date) -> DataFrame:
    """Every request a run would make per station: three hourly attempts per feed, one daily."""
    all_air = ",".join(AIR_VARIABLES)
    all_wx = ",".join(WEATHER_VARIABLES)
    # (feed, attempt, hourly variables, sends past_days)
    attempts = [
        ("air", 1, all_air, True),
        ("air", 2, all_air, False),
        ("air", 3, "pm2_5", False),
        ("wx", 1, all_wx, True),
        ("wx", 2, all_wx, False),
        ("wx", 3, "temperature_2m", False),
        ("daily", 1, None, False),
    ]
    options = F.array(
        *[
            F.struct(
                F.lit(feed).alias("feed"),
                F.lit(attempt).alias("attempt"),
                F.lit(hourly).cast("string").alias("hourly"),
                F.lit(past).alias("sends_past"),
            )
            for feed, attempt, hourly, past in attempts
        ]
    )
    rows = stations.join(windows.select("station_id", "past_days"), "station_id", "left").select(
        "station_id", "lat", "lon", "timezone", "api_id", "past_days", F.inline(options)
    )
    rows = rows.where((F.col("feed") != "daily") | F.col("api_id").isNotNull())
    daily = F.col("feed") == "daily"
    return rows.select(
        "station_id",
        "feed",
        F.col("attempt").cast("int"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "timezone",
        "hourly",
        F.when(F.col("sends_past"), F.col("past_days")).cast("int").alias("past_days"),
        F.when(~daily, F.lit(FORECAST_DAYS)).cast("int").alias("forecast_days"),
        F.when(daily, F.date_sub(F.lit(as_of), 1)).alias("start_date"),
        F.when(daily, F.date_add(F.lit(as_of), FORECAST_DAYS)).alias("end_date"),
    )


def request_plan(
    spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The feed requests of a run for every station, with their fallback attempts."""
    stations = read_table(spark, source, "stations")
    windows = backfill_window(spark, source, now)
    return plan_requests(stations, windows, as_of)


def rollup_days(hours: DataFrame, stations: DataFrame) -> DataFrame:
    """16 daily features per run, station and local day; city from the station registry.

    Means skip nulls (null over no values); ``pm2_5_max`` is the maximum;
    ``precipitation_sum`` is 0 when every hour is null. Wind direction is a
    plain arithmetic mean.
    """
    means = {v: F.avg(v).alias(f"{v}_mean") for v in HOURLY_VARIABLES if v != "precipitation"}
    per_day = hours.withColumn("date", local_day(F.col("time"))).groupBy("run_id", "station_id", "date").agg(
        *means.values(),
        F.max("pm2_5").alias("pm2_5_max"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("precipitation_sum"),
    )
    with_city = per_day.join(stations.select("station_id", "city"), "station_id", "inner")
    return with_city.select("run_id", "city", "station_id", "date", *FEATURES)


def daily_feature_rollup(spark: SparkSession, source: str) -> DataFrame:
    """16 daily features per backfill run, station and local day."""
    payloads = read_table(spark, source, "payloads")
    hours = P.pair_hours(P.hourly_rows(payloads))
    return rollup_days(hours, read_table(spark, source, "stations"))


def backfill_features(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily version-2 feature rows: per station and day, the row of the newest run covering it."""
    hours = P.pair_hours(P.hourly_rows(payloads))
    days = rollup_days(hours, stations)
    run_times = (
        P.choose_first_valid(payloads).groupBy("run_id").agg(F.max("fetched_at").alias("run_fetched_at"))
    )
    ranked = days.join(run_times, "run_id", "inner")
    best = latest_per_key(ranked, ["station_id", "date"], ["run_fetched_at", "run_id"], ["city", *FEATURES])
    return best.select("city", "station_id", "date", *FEATURES)


@dataclass
class BackfillResult:
    """What a backfill produced: both batches, its reject rows and the label-source status per station."""
    features: DataFrame
    labels: DataFrame
    rejects: DataFrame
    label_sources: DataFrame
    feature_batch_id: int | None
    label_batch_id: int | None


def feature_store_v2(spark: SparkSession, source: str) -> FeatureTable:
    """The version-2 feature table of ``source``: the landed store plus appended batches."""
    landed = landed_store(spark, source, "weather_daily_store")
    return feature_table(spark, source, "weather_daily_forecast", 2, ["city", "station_id"], "date", FEATURE_STORE, landed)


def label_store_v2(spark: SparkSession, source: str) -> FeatureTable:
    """The version-2 label table of ``source``: the landed store plus appended batches."""
    landed = landed_store(spark, source, "pm25_daily_store")
    return feature_table(spark, source, "air_quality_daily", 2, ["city", "station_id"], "date", LABEL_STORE, landed)


def backfill(spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW) -> BackfillResult:
    """Build both version-2 tables from raw inputs and append them as one batch each.

    A station whose sensor file is missing or unusable keeps its features and
    stops no other station; requests without a valid attempt become reject
    rows. The label write is skipped when there are no labels. Running again
    with the same ``now`` and inputs replays the same batches and changes nothing;
    what has landed since is appended as new batches.
    """
    stations = read_table(spark, source, "stations")
    payloads = read_table(spark, source, "payloads")
    lines = read_table(spark, source, "sensor_lines")

    features = backfill_features(payloads, stations)
    labels = daily_labels(stations, lines)

    feature_batch = feature_store_v2(spark, source).append(features, now)
    label_batch = label_store_v2(spark, source).append(labels, now)
    return BackfillResult(
        features=features,
        labels=labels,
        rejects=P.reject_requests(payloads),
        label_sources=station_sources(stations, lines).select("station_id", "status", "time_column", "value_column"),
        feature_batch_id=feature_batch,
        label_batch_id=label_batch,
    )


def backfill_feature_tables(spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The daily version-2 feature rows written by a backfill run."""
    result = backfill(spark, source, now)
    batch = feature_store_v2(spark, source).batch(result.feature_batch_id, now)
    return batch.select("city", "station_id", "date", *FEATURES)


def upsert_daily_features(spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Stored features after appending the backfill batch: its rows replace older ones per key."""
    stations = read_table(spark, source, "stations")
    batch = backfill_features(read_table(spark, source, "payloads"), stations)
    store = feature_store_v2(spark, source)
    store.append(batch, now)
    return store.current(FEATURES).select("city", "station_id", "date", *FEATURES)


def upsert_daily_labels(spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Stored labels after appending freshly read sensor labels as a new batch (skipped when empty)."""
    stations = read_table(spark, source, "stations")
    batch = daily_labels(stations, read_table(spark, source, "sensor_lines"))
    store = label_store_v2(spark, source)
    store.append(batch, now)
    return store.current(["pm2_5"]).select("city", "station_id", "date", "pm2_5")


READING_ORDER = ["fetched_at", "payload_id"]


def label_store_v1(spark: SparkSession, source: str) -> FeatureTable:
    """The version-1 label table, resolved by the fetch time of each reading."""
    return feature_table(
        spark, source, "air_quality_daily", 1, ["station_id"], "date", LABELS_V1, order=READING_ORDER
    )


def weather_store_v1(spark: SparkSession, source: str) -> FeatureTable:
    """The version-1 daily weather table, resolved by the fetch time of each response."""
    return feature_table(
        spark, source, "weather_daily_forecast", 1, ["station_id"], "date", WEATHER_V1, order=READING_ORDER
    )


def reading_rows(payloads: DataFrame) -> DataFrame:
    """Usable live readings keyed by station and written day, newest fetch first per key."""
    readings = P.current_readings(payloads).where(F.col("date").isNotNull())
    return P.newest_fetch(readings, ["pm2_5"]).select("station_id", "date", "pm2_5", "fetched_at", "payload_id")


def weather_rows(payloads: DataFrame) -> DataFrame:
    """Daily weather rows keyed by station and day, newest fetch per key."""
    candidates = P.daily_weather_candidates(payloads).where(F.col("date").isNotNull())
    best = P.newest_fetch(candidates, DAILY_WEATHER_VARIABLES)
    return best.select("date", *DAILY_WEATHER_VARIABLES, "station_id", "fetched_at", "payload_id")


def apply_daily_batch(
    spark: SparkSession, source: str, payloads: DataFrame, written_at: dt.datetime
) -> None:
    """Upsert one batch of landed payloads into both version-1 tables.

    Rows keep the fetch time and payload id of their reading, and the tables
    resolve on those, so batches applied in any order give the same contents.
    """
    for store, rows in (
        (label_store_v1(spark, source), reading_rows(payloads)),
        (weather_store_v1(spark, source), weather_rows(payloads)),
    ):
        store.append(rows, written_at)


def daily_increment(spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The version-1 label table after a daily run over the landed payloads."""
    payloads = read_table(spark, source, "payloads")
    apply_daily_batch(spark, source, payloads, now)
    return label_store_v1(spark, source).current(["pm2_5"]).select("station_id", "date", "pm2_5")


def daily_rejects(payloads: DataFrame) -> DataFrame:
    """Current and daily responses that the daily run rejects, with the reason."""
    return P.reject_requests(payloads.where(F.col("feed").isin("current", "daily")))


def daily_run_rejects(spark: SparkSession, source: str) -> DataFrame:
    """The quarantine of a daily run: live-reading and daily-weather requests that yield nothing."""
    return daily_rejects(read_table(spark, source, "payloads"))


def missing_ranges(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Runs of consecutive label days that lack complete features: station_id, start_date, end_date, days, absent_days.

    ``absent_days`` have no feature row at all; the others have one with nulls.
    """
    complete = reduce(and_, (F.col(c).isNotNull() for c in FEATURES))
    covered = features.groupBy("station_id", "date").agg(F.bool_or(complete).alias("covered"))
    wanted = labels.where(F.col(LABEL).isNotNull()).select("station_id", "date").distinct()
    open_days = wanted.join(covered, ["station_id", "date"], "left").where("not coalesce(covered, false)")
    # In a run of consecutive days, the date less its rank stays the same.
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    runs = open_days.withColumn("run", F.date_sub("date", rank)).groupBy("station_id", "run")
    return runs.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("days"),
        F.count_if(F.col("covered").isNull()).alias("absent_days"),
    ).drop("run")


def refetch_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Date ranges of each station to request from the feeds again, which the backfill window no longer reaches."""
    return missing_ranges(current_label_rows(spark, source), current_feature_rows(spark, source))


# Reference SQL (DuckDB) for the ingest jobs, at the default clock.
_NOW_SQL = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"
_AS_OF_SQL = "DATE '2026-05-01'"

BACKFILL_WINDOW_SQL = f"""
WITH {SENSOR_BASE_SQL},
latest AS (SELECT station_id, max(date) AS latest_label FROM labels GROUP BY station_id)
SELECT s.station_id, l.latest_label,
    CAST(CASE WHEN l.latest_label IS NULL THEN 14
         ELSE greatest(14, least(360, greatest(0,
              datediff('day', l.latest_label, CAST(timezone(s.timezone, {_NOW_SQL}) AS DATE)) + 1))) END AS INTEGER)
        AS past_days
FROM stations s LEFT JOIN latest l USING (station_id)
"""

REQUEST_PLAN_SQL = f"""
WITH w AS ({BACKFILL_WINDOW_SQL}),
a(feed, attempt, hourly, sends_past) AS (VALUES
    ('air', 1, '{",".join(AIR_VARIABLES)}', true), ('air', 2, '{",".join(AIR_VARIABLES)}', false),
    ('air', 3, 'pm2_5', false),
    ('wx', 1, '{",".join(WEATHER_VARIABLES)}', true), ('wx', 2, '{",".join(WEATHER_VARIABLES)}', false),
    ('wx', 3, 'temperature_2m', false),
    ('daily', 1, NULL, false))
SELECT s.station_id, a.feed, CAST(a.attempt AS INTEGER) AS attempt, s.lat AS latitude, s.lon AS longitude,
    s.timezone, a.hourly, CASE WHEN a.sends_past THEN w.past_days END AS past_days,
    CASE WHEN a.feed <> 'daily' THEN 7 END AS forecast_days,
    CASE WHEN a.feed = 'daily' THEN {_AS_OF_SQL} - 1 END AS start_date,
    CASE WHEN a.feed = 'daily' THEN {_AS_OF_SQL} + 7 END AS end_date
FROM stations s LEFT JOIN w USING (station_id) CROSS JOIN a
WHERE a.feed <> 'daily' OR s.api_id IS NOT NULL
"""

_MEANS_SQL = ", ".join(f"avg({v}) AS {v}_mean" for v in HOURLY_VARIABLES if v != "precipitation")

DAILY_FEATURE_ROLLUP_SQL = f"""
WITH h AS ({P.HOURLY_JOIN_SQL}),
d AS (
    SELECT run_id, station_id, CAST(time AS DATE) AS date, {_MEANS_SQL},
        max(pm2_5) AS pm2_5_max, coalesce(sum(precipitation), 0.0) AS precipitation_sum
    FROM h GROUP BY run_id, station_id, CAST(time AS DATE))
SELECT d.run_id, s.city, d.station_id, d.date, {", ".join("d." + f for f in FEATURES)}
FROM d JOIN stations s USING (station_id)
"""

BACKFILL_FEATURE_TABLES_SQL = f"""
WITH r AS ({DAILY_FEATURE_ROLLUP_SQL}),
t AS (SELECT run_id, max(fetched_at) AS run_fetched_at FROM ({P.FIRST_VALID_PAYLOAD_SQL}) GROUP BY run_id)
SELECT r.city, r.station_id, r.date, {", ".join("r." + f for f in FEATURES)}
FROM r JOIN t USING (run_id)
QUALIFY row_number() OVER (PARTITION BY r.station_id, r.date ORDER BY t.run_fetched_at DESC, r.run_id DESC) = 1
"""

UPSERT_DAILY_FEATURES_SQL = f"""
WITH b AS ({BACKFILL_FEATURE_TABLES_SQL}),
cur AS ({CURRENT_FEATURE_ROWS_SQL})
SELECT city, station_id, date, {", ".join(FEATURES)} FROM b
UNION ALL
SELECT city, station_id, date, {", ".join(FEATURES)} FROM cur
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.city = cur.city AND b.station_id = cur.station_id AND b.date = cur.date)
"""

UPSERT_DAILY_LABELS_SQL = f"""
WITH {SENSOR_BASE_SQL},
cur AS ({CURRENT_LABEL_ROWS_SQL})
SELECT city, station_id, date, pm2_5 FROM labels
UNION ALL
SELECT city, station_id, date, pm2_5 FROM cur
WHERE NOT EXISTS (SELECT 1 FROM labels b WHERE b.city = cur.city AND b.station_id = cur.station_id AND b.date = cur.date)
"""

DAILY_INCREMENT_SQL = f"""
SELECT station_id, date, pm2_5 FROM ({P.DECODE_CURRENT_READING_SQL}) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

REFETCH_RANGES_SQL = f"""
WITH l AS (SELECT DISTINCT station_id, date FROM ({CURRENT_LABEL_ROWS_SQL}) WHERE pm2_5 IS NOT NULL),
f AS (
    SELECT station_id, date, bool_or({" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}) AS covered
    FROM ({CURRENT_FEATURE_ROWS_SQL}) GROUP BY station_id, date),
u AS (
    SELECT station_id, date, f.covered IS NULL AS absent, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run
    FROM l LEFT JOIN f USING (station_id, date) WHERE f.covered IS NOT TRUE)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, count(*) FILTER (WHERE absent) AS absent_days
FROM u GROUP BY station_id, run
"""
