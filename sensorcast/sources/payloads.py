"""Landed feed responses: choosing attempts, quarantining failures, decoding bodies.

Each row of ``payloads`` is one request attempt of one feed within a run (one
station's fetch in one job). Hourly feeds (``air``, ``wx``) carry parallel
arrays; the daily feed carries provider-aggregated days; the current feed one
live reading. Rows delivered twice share a ``payload_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.functions.scalars import nan_to_null
from sensorcast.operators.latest import first_per_key, latest_per_key
from sensorcast.schemas import AIR_VARIABLES, DAILY_WEATHER_VARIABLES, HOURLY_VARIABLES, WEATHER_VARIABLES
from sensorcast.session import read_table

HOURLY_FEEDS = ["air", "wx"]
FEED_VARIABLES = {"air": AIR_VARIABLES, "wx": WEATHER_VARIABLES}

def _series_schema(key: str, variables: list[str]) -> T.StructType:
    """``{key: {time: [text], VAR: [number]}}``; numbers parse straight to doubles, other keys are skipped."""
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(v, T.ArrayType(T.DoubleType())) for v in variables]
    return T.StructType([T.StructField(key, T.StructType(fields))])


_HOURLY = _series_schema("hourly", HOURLY_VARIABLES)
_DAILY = _series_schema("daily", DAILY_WEATHER_VARIABLES)

# A JSON number directly after the "v" key of the pm25 reading object.
_NUMERIC_V = r'"v"\s*:\s*-?[0-9]'


def _top_keys(body: Column) -> Column:
    return F.coalesce(F.json_object_keys(body), F.array().cast("array<string>"))


def has_hourly(body: Column) -> Column:
    """The body is a JSON object with a key ``hourly``."""
    return F.array_contains(_top_keys(body), "hourly")


def has_daily(body: Column) -> Column:
    """The body has a ``daily`` object."""
    return F.coalesce(F.get_json_object(body, "$.daily").startswith("{"), F.lit(False))


def current_status(body: Column) -> Column:
    """The ``status`` field of a current-feed body."""
    return F.get_json_object(body, "$.status")


def has_reading(body: Column) -> Column:
    """Status exactly ``ok`` and a numeric ``data.iaqi.pm25.v``."""
    reading = F.get_json_object(body, "$.data.iaqi.pm25")
    return F.coalesce((current_status(body) == "ok") & reading.rlike(_NUMERIC_V), F.lit(False))


def choose_first_valid(payloads: DataFrame, keep_body: bool = False) -> DataFrame:
    """Per run and hourly feed, the lowest attempt whose body carries hourly data.

    Ties on attempt go to the lowest ``payload_id``. ``reduced`` marks the
    single-variable fallback (attempt 3). Requests without a valid attempt are
    left to :func:`reject_requests`.
    """
    # Copies share payload_id and are identical, so picking one row per request counts them once.
    valid = payloads.where(F.col("feed").isin(HOURLY_FEEDS) & has_hourly(F.col("body")))
    values = ["station_id", "fetched_at"] + (["body"] if keep_body else [])
    chosen = first_per_key(valid, ["run_id", "feed"], ["attempt", "payload_id"], values)
    cols = ["run_id", "feed", "station_id", "attempt", "payload_id", "fetched_at"]
    out = chosen.withColumn("reduced", F.col("attempt") == 3)
    return out.select(*cols, "reduced", *(["body"] if keep_body else []))


def reject_requests(payloads: DataFrame) -> DataFrame:
    """Requests (run and feed) that yield nothing, with the reason and attempt count.

    Every figure is a distinct count, a maximum or an any-of, so copies of a row count once.
    """
    rows = payloads
    body = F.col("body")
    usable = (
        F.when(F.col("feed").isin(HOURLY_FEEDS), has_hourly(body))
        .when(F.col("feed") == "daily", has_daily(body))
        .when(F.col("feed") == "current", has_reading(body))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("feed").isin(HOURLY_FEEDS), F.lit("no_hourly"))
        .when(F.col("feed") == "daily", F.lit("no_daily"))
        .when(F.coalesce(current_status(body), F.lit("")) != "ok", F.lit("status"))
        .otherwise(F.lit("no_value"))
    )
    per_request = rows.groupBy("run_id", "feed").agg(
        F.first("station_id").alias("station_id"),
        F.max(usable.cast("int")).alias("_usable"),
        F.max_by(reason, F.struct("attempt", "payload_id")).alias("reason"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_request.where(F.col("_usable") == 0).select(
        "run_id", "feed", "station_id", "reason", "attempts", "last_fetched_at"
    )


def hourly_rows(payloads: DataFrame) -> DataFrame:
    """Chosen hourly responses as one row per position of ``hourly.time``.

    Each variable column holds the value at the same position of its array;
    JSON null, a shorter or absent array, or a variable of the other feed is null.
    """
    chosen = choose_first_valid(payloads, keep_body=True)
    hourly = F.from_json(F.col("body"), _HOURLY)["hourly"]
    parsed = chosen.select("run_id", "feed", "station_id", hourly.alias("h"))
    no_text = F.array().cast("array<string>")
    no_values = F.array().cast("array<double>")
    series = [F.coalesce(F.col("h")["time"], no_text)] + [F.coalesce(F.col("h")[v], no_values) for v in HOURLY_VARIABLES]
    names = ["time"] + HOURLY_VARIABLES
    zipped = F.arrays_zip(*[s.alias(n) for s, n in zip(series, names)])
    exploded = parsed.select(
        "run_id",
        "feed",
        "station_id",
        F.size(F.col("h")["time"]).alias("_n"),
        F.posexplode(zipped).alias("pos", "z"),
    ).where(F.col("pos") < F.col("_n"))
    columns = {
        v: F.when(
            F.col("feed") == ("air" if v in AIR_VARIABLES else "wx"),
            nan_to_null(F.col("z")[v]),
        )
        for v in HOURLY_VARIABLES
    }
    return exploded.select(
        "run_id",
        "feed",
        "station_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("z")["time"].try_cast("timestamp_ntz").alias("time"),
        *[columns[v].alias(v) for v in HOURLY_VARIABLES],
    )


def pair_hours(hours: DataFrame) -> DataFrame:
    """Air hours paired with weather hours of the same run on equal local time.

    An hour present in one feed only is dropped; a repeated time keeps every pairing.
    """
    air = hours.where(F.col("feed") == "air").select("run_id", "station_id", "time", *AIR_VARIABLES)
    wx = hours.where(F.col("feed") == "wx").select("run_id", "time", *WEATHER_VARIABLES)
    return air.join(wx, ["run_id", "time"], "inner").select(
        "run_id", "station_id", "time", *AIR_VARIABLES, *WEATHER_VARIABLES
    )


def written_time(body: Column) -> Column:
    """The time of a live reading as written, without zone; null if it is none."""
    stamp = F.get_json_object(body, "$.data.time.s")
    return F.when(
        stamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), stamp.try_cast("timestamp_ntz")
    )


def current_readings(payloads: DataFrame) -> DataFrame:
    """Live readings: one dated PM2.5 value per usable current-feed response."""
    rows = payloads.where((F.col("feed") == "current") & has_reading(F.col("body")))
    reading_time = written_time(F.col("body"))
    value = F.get_json_object(F.col("body"), "$.data.iaqi.pm25.v").try_cast("double")
    decoded = rows.select(
        "payload_id",
        "station_id",
        "api_id",
        reading_time.alias("reading_time"),
        reading_time.cast("date").alias("date"),
        nan_to_null(value).alias("pm2_5"),
        "fetched_at",
    )
    # Copies decode to identical small rows; de-duplicating here ships no bodies.
    return decoded.dropDuplicates(["payload_id"])


def daily_weather_candidates(payloads: DataFrame) -> DataFrame:
    """Every day of every usable daily-feed response, with the fetch that produced it.

    Copies of a response give identical candidates, which the newest-fetch choice counts once.
    """
    rows = payloads.where((F.col("feed") == "daily") & has_daily(F.col("body")))
    daily = F.from_json(F.col("body"), _DAILY)["daily"]
    parsed = rows.select("payload_id", "station_id", "fetched_at", daily.alias("d"))
    no_text = F.array().cast("array<string>")
    no_values = F.array().cast("array<double>")
    zipped = F.arrays_zip(
        F.coalesce(F.col("d")["time"], no_text).alias("time"),
        *[F.coalesce(F.col("d")[v], no_values).alias(v) for v in DAILY_WEATHER_VARIABLES],
    )
    exploded = parsed.select(
        "payload_id",
        "station_id",
        "fetched_at",
        F.size(F.col("d")["time"]).alias("_n"),
        F.posexplode(zipped).alias("pos", "z"),
    ).where(F.col("pos") < F.col("_n"))
    return exploded.select(
        F.col("z")["time"].try_cast("date").alias("date"),
        *[nan_to_null(F.col("z")[v]).alias(v) for v in DAILY_WEATHER_VARIABLES],
        "station_id",
        "fetched_at",
        "payload_id",
    )


def newest_fetch(candidates: DataFrame, values: list[str]) -> DataFrame:
    """Per station and date, the candidate of the latest fetch (ties: higher payload_id)."""
    return latest_per_key(candidates, ["station_id", "date"], ["fetched_at", "payload_id"], values)


def daily_weather(payloads: DataFrame) -> DataFrame:
    """The version-1 weather table: four provider values per station and day, newest fetch winning."""
    best = newest_fetch(daily_weather_candidates(payloads).where(F.col("date").isNotNull()), DAILY_WEATHER_VARIABLES)
    return best.select("date", *DAILY_WEATHER_VARIABLES, "station_id")


def _payloads(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "payloads")


def first_valid_payload(spark: SparkSession, source: str) -> DataFrame:
    """The attempt used for every hourly backfill request that has one."""
    return choose_first_valid(_payloads(spark, source))


def payload_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Requests that yield nothing, quarantined with their reason."""
    return reject_requests(_payloads(spark, source))


def decode_hourly(spark: SparkSession, source: str) -> DataFrame:
    """Chosen air and weather responses as one row per hour."""
    return hourly_rows(_payloads(spark, source))


def hourly_join(spark: SparkSession, source: str) -> DataFrame:
    """Air and weather hours of each run paired on the local hour."""
    return pair_hours(hourly_rows(_payloads(spark, source)))


def decode_current_reading(spark: SparkSession, source: str) -> DataFrame:
    """Live PM2.5 readings, one per usable current-feed response."""
    return current_readings(_payloads(spark, source))


def decode_daily_weather(spark: SparkSession, source: str) -> DataFrame:
    """The version-1 daily weather rows, newest fetch winning per station and day."""
    return daily_weather(_payloads(spark, source))


# Reference SQL (DuckDB) for the payload decoders.
DISTINCT_PAYLOADS_SQL = """
SELECT * FROM payloads QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) = 1
"""

_HAS_HOURLY_SQL = (
    "CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
    "THEN list_contains(json_keys(body), 'hourly') ELSE false END"
)
_HAS_DAILY_SQL = "CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.daily') = 'OBJECT', false) ELSE false END"
_HAS_READING_SQL = (
    "CASE WHEN json_valid(body) THEN coalesce(json_extract_string(body, '$.status') = 'ok' "
    "AND json_type(body, '$.data.iaqi.pm25.v') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) ELSE false END"
)

FIRST_VALID_PAYLOAD_SQL = f"""
WITH p AS ({DISTINCT_PAYLOADS_SQL})
SELECT run_id, feed, station_id, attempt, payload_id, fetched_at, attempt = 3 AS reduced
FROM p WHERE feed IN ('air', 'wx') AND {_HAS_HOURLY_SQL}
QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY attempt, payload_id) = 1
"""

PAYLOAD_REJECTS_SQL = f"""
WITH p AS ({DISTINCT_PAYLOADS_SQL}),
f AS (
    SELECT *,
        CASE WHEN feed IN ('air', 'wx') THEN {_HAS_HOURLY_SQL}
             WHEN feed = 'daily' THEN {_HAS_DAILY_SQL}
             WHEN feed = 'current' THEN {_HAS_READING_SQL}
             ELSE false END AS usable,
        CASE WHEN feed IN ('air', 'wx') THEN 'no_hourly'
             WHEN feed = 'daily' THEN 'no_daily'
             WHEN coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END, '') <> 'ok'
                THEN 'status'
             ELSE 'no_value' END AS reason
    FROM p)
SELECT run_id, feed, any_value(station_id) AS station_id, arg_max(reason, (attempt, payload_id)) AS reason,
       count(DISTINCT attempt) AS attempts, max(fetched_at) AS last_fetched_at
FROM f GROUP BY run_id, feed HAVING NOT bool_or(usable)
"""

_CHOSEN_BODIES_SQL = f"""
SELECT p.run_id, p.feed, p.station_id, p.body
FROM ({DISTINCT_PAYLOADS_SQL}) p
JOIN ({FIRST_VALID_PAYLOAD_SQL}) c ON p.payload_id = c.payload_id
"""


def _series_type_sql(variables: list[str]) -> str:
    return "{" + ", ".join(['"time": ["VARCHAR"]'] + [f'"{v}": ["DOUBLE"]' for v in variables]) + "}"


def _hourly_value_sql(v: str) -> str:
    feed = "air" if v in AIR_VARIABLES else "wx"
    return f"CASE WHEN feed = '{feed}' THEN h.{v}[pos + 1] END AS {v}"


DECODE_HOURLY_SQL = f"""
WITH c AS (SELECT run_id, feed, station_id,
              json_transform(json_extract(body, '$.hourly'), '{_series_type_sql(HOURLY_VARIABLES)}') AS h
           FROM ({_CHOSEN_BODIES_SQL})),
e AS (SELECT *, unnest(range(CAST(coalesce(len(h.time), 0) AS BIGINT))) AS pos FROM c)
SELECT run_id, feed, station_id, CAST(pos AS INTEGER) AS pos,
    TRY_CAST(h.time[pos + 1] AS TIMESTAMP) AS time,
    {", ".join(_hourly_value_sql(v) for v in HOURLY_VARIABLES)}
FROM e
"""

HOURLY_JOIN_SQL = f"""
WITH d AS ({DECODE_HOURLY_SQL})
SELECT a.run_id, a.station_id, a.time, {", ".join("a." + v for v in AIR_VARIABLES)},
       {", ".join("w." + v for v in WEATHER_VARIABLES)}
FROM d a JOIN d w ON a.feed = 'air' AND w.feed = 'wx' AND a.run_id = w.run_id AND a.time = w.time
"""

DECODE_CURRENT_READING_SQL = f"""
WITH p AS ({DISTINCT_PAYLOADS_SQL}),
r AS (SELECT *, TRY_CAST(json_extract_string(body, '$.data.time.s') AS TIMESTAMP) AS reading_time
      FROM p WHERE feed = 'current' AND {_HAS_READING_SQL})
SELECT payload_id, station_id, api_id, reading_time, CAST(reading_time AS DATE) AS date,
       CAST(json_extract_string(body, '$.data.iaqi.pm25.v') AS DOUBLE) AS pm2_5, fetched_at
FROM r
"""

DECODE_DAILY_WEATHER_SQL = f"""
WITH p AS ({DISTINCT_PAYLOADS_SQL}),
d AS (SELECT payload_id, station_id, fetched_at,
          json_transform(json_extract(body, '$.daily'), '{_series_type_sql(DAILY_WEATHER_VARIABLES)}') AS d
      FROM p WHERE feed = 'daily' AND {_HAS_DAILY_SQL}),
e AS (SELECT *, unnest(range(CAST(coalesce(len(d.time), 0) AS BIGINT))) AS pos FROM d),
c AS (SELECT TRY_CAST(d.time[pos + 1] AS DATE) AS date,
        {", ".join(f"d.{v}[pos + 1] AS {v}" for v in DAILY_WEATHER_VARIABLES)},
        station_id, fetched_at, payload_id FROM e)
SELECT date, {", ".join(DAILY_WEATHER_VARIABLES)}, station_id FROM c WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""
