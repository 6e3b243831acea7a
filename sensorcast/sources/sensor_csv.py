"""Sensor CSV files, landed one row per physical line, turned into daily labels.

Every file has its own header, so columns are resolved per file by alias and
never by one header applied to all files. The header table (one row per file)
is joined back to the data lines with a salted join: a single super-site file
may hold a large share of all lines, and its lines are spread over several
tasks instead of one. Readings are then averaged per station and local day,
with map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.scalars import (
    CSV_FIELD_SQL_PATTERN,
    DECIMAL_PATTERN,
    SENSOR_TIME_PATTERN,
    csv_fields,
    parse_decimal,
    parse_sensor_day,
)
from sensorcast.operators.joins import SALTS, hot_key_join
from sensorcast.schemas import PM25_ALIASES, TIME_ALIASES
from sensorcast.session import read_table

_WHITESPACE = " \t\r\n"


def _without_replacement_chars(text: Column) -> Column:
    return F.replace(text, F.lit("\ufffd"), F.lit(""))


def _first_index(names: Column, aliases: list[str]) -> Column:
    """0-based position of the first header name that is one of ``aliases``; null if none."""
    positions = F.sequence(F.lit(0), F.greatest(F.size(names) - 1, F.lit(0)))
    hits = F.filter(positions, lambda i: F.array_contains(F.array(*[F.lit(a) for a in aliases]), F.get(names, i)))
    return F.get(hits, 0)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and the chosen time and value columns."""
    header = lines.where(F.col("line_no") == 0).select(
        "path", F.transform(csv_fields(_without_replacement_chars(F.col("text"))), lambda x: F.trim(x, F.lit(_WHITESPACE))).alias("fields")
    )
    names = F.transform(F.col("fields"), lambda x: F.lower(x))
    with_index = header.select(
        "path",
        "fields",
        _first_index(names, TIME_ALIASES).alias("time_index"),
        _first_index(names, PM25_ALIASES).alias("value_index"),
        _first_index(names, ["unit"]).alias("unit_index"),
    )
    return with_index.select(
        "path",
        "time_index",
        "value_index",
        "unit_index",
        F.get(F.col("fields"), F.col("time_index")).alias("time_column"),
        F.get(F.col("fields"), F.col("value_index")).alias("value_column"),
    )


def station_sources(stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Per station, its label source status and the columns chosen from its header.

    ``no_source`` without a sensor file, ``failed`` when the file has no lines
    or its header lacks a time or PM2.5 alias, ``ok`` otherwise.
    """
    headers = file_headers(lines)
    joined = stations.select("station_id", "city", "sensor_csv").join(
        headers, F.col("sensor_csv") == F.col("path"), "left"
    )
    usable = F.col("time_index").isNotNull() & F.col("value_index").isNotNull()
    status = F.when(F.col("sensor_csv").isNull(), "no_source").when(usable, "ok").otherwise("failed")
    return joined.select(
        "station_id",
        "city",
        "sensor_csv",
        status.alias("status"),
        F.when(usable, F.col("time_column")).alias("time_column"),
        F.when(usable, F.col("value_column")).alias("value_column"),
        F.when(usable, F.col("time_index")).alias("time_index"),
        F.when(usable, F.col("value_index")).alias("value_index"),
        F.when(usable, F.col("unit_index")).alias("unit_index"),
    )


def classified_lines(stations: DataFrame, lines: DataFrame, salts: int = SALTS) -> DataFrame:
    """Data lines of usable files with their parsed day and value, or the reason they fail.

    ``reason`` is ``blank`` (empty or white space only), ``bad_time`` or
    ``bad_value``, first failing test first; null for a kept line. ``time`` and
    ``unit`` are the texts of those fields; a file without a unit column has a null unit.
    """
    usable_files = (
        station_sources(stations, lines)
        .where(F.col("status") == "ok")
        .select(F.col("sensor_csv").alias("path"), "time_index", "value_index", "unit_index")
        .dropDuplicates(["path"])
    )
    data = lines.where(F.col("line_no") > 0)
    joined = hot_key_join(data, usable_files, ["path"], salt_by="line_id", salts=salts)
    # Split each line once; later projections only pick fields from the array.
    split = joined.select(
        "line_id",
        "path",
        "line_no",
        "time_index",
        "value_index",
        "unit_index",
        _without_replacement_chars(F.col("text")).alias("_text"),
    ).select("*", csv_fields(F.col("_text")).alias("_fields"))
    picked = split.select(
        "line_id",
        "path",
        "line_no",
        (F.trim(F.col("_text"), F.lit(_WHITESPACE)) == "").alias("_blank"),
        F.get(F.col("_fields"), F.col("time_index")).alias("_time"),
        F.get(F.col("_fields"), F.col("value_index")).alias("_value"),
        F.get(F.col("_fields"), F.col("unit_index")).alias("unit"),
    )
    parsed = picked.select(
        "line_id",
        "path",
        "line_no",
        "_blank",
        parse_sensor_day(F.col("_time")).alias("date"),
        parse_decimal(F.col("_value")).alias("pm2_5"),
        F.col("_time").alias("time"),
        "unit",
    )
    reason = (
        F.when(F.col("_blank"), "blank")
        .when(F.col("date").isNull(), "bad_time")
        .when(F.col("pm2_5").isNull(), "bad_value")
    )
    return parsed.withColumn("reason", reason).drop("_blank")


def daily_labels(stations: DataFrame, lines: DataFrame, salts: int = SALTS) -> DataFrame:
    """Mean of the valid readings per station and written day (offsets ignored)."""
    kept = classified_lines(stations, lines, salts).where(F.col("reason").isNull())
    per_file = kept.groupBy("path", "date").agg(F.avg("pm2_5").alias("pm2_5"))
    owners = stations.where(F.col("sensor_csv").isNotNull()).select("city", "station_id", F.col("sensor_csv").alias("path"))
    return per_file.join(owners, "path", "inner").select("city", "station_id", "date", "pm2_5")


def sensor_daily_labels(spark: SparkSession, source: str) -> DataFrame:
    """Daily PM2.5 labels per station read from the sensor files of ``source``."""
    return daily_labels(read_table(spark, source, "stations"), read_table(spark, source, "sensor_lines"))


def sensor_file_status(spark: SparkSession, source: str) -> DataFrame:
    """Per station, whether its label source is usable, with the columns chosen and label days."""
    stations = read_table(spark, source, "stations")
    lines = read_table(spark, source, "sensor_lines")
    sources = station_sources(stations, lines)
    days = daily_labels(stations, lines).groupBy("station_id").agg(F.count(F.lit(1)).alias("label_days"))
    return sources.join(days, "station_id", "left").select(
        "station_id",
        "status",
        "time_column",
        "value_column",
        F.when(F.col("status") == "ok", F.coalesce("label_days", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("label_days"),
    )


def sensor_line_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Dropped data lines of usable sensor files, with the reason."""
    stations = read_table(spark, source, "stations")
    lines = read_table(spark, source, "sensor_lines")
    dropped = classified_lines(stations, lines).where(F.col("reason").isNotNull())
    return dropped.select("line_id", "path", "line_no", "reason")


def site_spread(stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Per station and written hour, how far the readings of its co-located units lie apart.

    Only files with a ``unit`` column count, and of them the kept lines with a
    clock time and a unit. A unit's value is the mean of its readings in the hour.
    Readings are first added up per unit, within tasks, so a site with a large
    share of all lines reaches the comparison as one row for each unit and hour.
    """
    clock = F.regexp_extract(F.trim("time"), r"^[^ T]+[ T]([0-9]{1,2}):", 1)
    read = classified_lines(stations, lines).where("reason is null").select(
        "path",
        F.when(clock != "", F.timestamp_add("HOUR", clock.try_cast("int"), F.col("date").cast("timestamp_ntz"))).alias("hour"),
        F.trim("unit", F.lit(_WHITESPACE)).alias("unit"),
        "pm2_5",
    )
    each = read.where("hour is not null and unit != ''").groupBy("path", "hour", "unit").agg(
        F.count("*").alias("readings"), F.avg("pm2_5").alias("value")
    )
    site = each.groupBy("path", "hour").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("units"),
        F.min(F.struct("value", "unit")).alias("low"),
        F.min(F.struct(-F.col("value"), "unit")).alias("high"),
        F.max("value").alias("highest"),
        F.percentile("value", F.lit(0.5)).alias("median"),
    )
    owners = stations.select("station_id", F.col("sensor_csv").alias("path"))
    return site.join(owners, "path").select(
        "station_id",
        "hour",
        "readings",
        "units",
        F.col("low.value").alias("lowest"),
        "highest",
        "median",
        (F.col("highest") - F.col("low.value")).alias("spread"),
        F.col("low.unit").alias("low_unit"),
        F.col("high.unit").alias("high_unit"),
    )


def sensor_site_spread(spark: SparkSession, source: str) -> DataFrame:
    """Hourly spread between the units of each site of ``source``, to find faulty units; see ``site_spread``."""
    return site_spread(read_table(spark, source, "stations"), read_table(spark, source, "sensor_lines"))


def _alias_list_sql(aliases: list[str]) -> str:
    return "[" + ", ".join("'" + a + "'" for a in aliases) + "]"


_UNQUOTE_SQL = (
    "CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
)

# Reference SQL (DuckDB) for the sensor-file jobs.
SENSOR_BASE_SQL = f"""
lines AS (SELECT line_id, path, line_no, replace(text, '�', '') AS t FROM sensor_lines),
hdr AS (
    SELECT path, list_transform(regexp_extract_all(',' || t, '{CSV_FIELD_SQL_PATTERN}', 1),
                                lambda x: trim({_UNQUOTE_SQL}, ' \t\r\n')) AS fields
    FROM lines WHERE line_no = 0),
idx AS (
    SELECT path, fields,
        nullif(list_position(list_transform(fields, lambda x: list_contains({_alias_list_sql(TIME_ALIASES)}, lower(x))),
                             true), 0) - 1 AS ti,
        nullif(list_position(list_transform(fields, lambda x: list_contains({_alias_list_sql(PM25_ALIASES)}, lower(x))),
                             true), 0) - 1 AS vi
    FROM hdr),
src AS (
    SELECT s.station_id, s.city, s.sensor_csv,
        CASE WHEN s.sensor_csv IS NULL THEN 'no_source'
             WHEN i.ti IS NOT NULL AND i.vi IS NOT NULL THEN 'ok' ELSE 'failed' END AS status,
        i.ti, i.vi, i.fields
    FROM stations s LEFT JOIN idx i ON s.sensor_csv = i.path),
okf AS (SELECT DISTINCT sensor_csv AS path, ti, vi FROM src WHERE status = 'ok'),
parsed AS (
    SELECT l.line_id, l.path, l.line_no, trim(l.t, ' \t\r\n') = '' AS blank,
        list_transform(regexp_extract_all(',' || l.t, '{CSV_FIELD_SQL_PATTERN}', 1), lambda x: {_UNQUOTE_SQL}) AS f, o.ti, o.vi
    FROM lines l JOIN okf o ON l.path = o.path WHERE l.line_no > 0),
fields AS (SELECT line_id, path, line_no, blank, trim(f[ti + 1]) AS tf, trim(f[vi + 1]) AS vf FROM parsed),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(tf, '{SENSOR_TIME_PATTERN}') THEN TRY_CAST(
            split_part(translate(regexp_extract(tf, '{SENSOR_TIME_PATTERN}', 1), '/', '-'), '-', 1) || '-' ||
            lpad(split_part(translate(regexp_extract(tf, '{SENSOR_TIME_PATTERN}', 1), '/', '-'), '-', 2), 2, '0')
            || '-' ||
            lpad(split_part(translate(regexp_extract(tf, '{SENSOR_TIME_PATTERN}', 1), '/', '-'), '-', 3), 2, '0')
            AS DATE) END AS date,
        CASE WHEN regexp_matches(vf, '{DECIMAL_PATTERN}') THEN TRY_CAST(vf AS DOUBLE) END AS pm2_5
    FROM fields),
classified AS (
    SELECT line_id, path, line_no, date, pm2_5,
        CASE WHEN blank THEN 'blank' WHEN date IS NULL THEN 'bad_time' WHEN pm2_5 IS NULL THEN 'bad_value' END AS reason
    FROM typed),
labels AS (
    SELECT s.city, s.station_id, c.date, avg(c.pm2_5) AS pm2_5
    FROM classified c JOIN stations s ON s.sensor_csv = c.path
    WHERE c.reason IS NULL GROUP BY s.city, s.station_id, c.date)
"""

SENSOR_DAILY_LABELS_SQL = f"WITH {SENSOR_BASE_SQL} SELECT * FROM labels"

SENSOR_FILE_STATUS_SQL = f"""
WITH {SENSOR_BASE_SQL},
days AS (SELECT station_id, count(*) AS n FROM labels GROUP BY station_id)
SELECT src.station_id, status,
    CASE WHEN status = 'ok' THEN fields[ti + 1] END AS time_column,
    CASE WHEN status = 'ok' THEN fields[vi + 1] END AS value_column,
    CASE WHEN status = 'ok' THEN coalesce(days.n, 0) ELSE 0 END AS label_days
FROM src LEFT JOIN days USING (station_id)
"""

SENSOR_LINE_QUARANTINE_SQL = f"""
WITH {SENSOR_BASE_SQL}
SELECT line_id, path, line_no, reason FROM classified WHERE reason IS NOT NULL
"""

SENSOR_SITE_SPREAD_SQL = f"""
WITH {SENSOR_BASE_SQL},
units AS (SELECT path, list_position(list_transform(fields, lambda x: lower(x)), 'unit') AS ui FROM hdr),
r AS (
    SELECT p.path, trim(p.f[u.ui], ' \t\r\n') AS unit, c.pm2_5,
        c.date + to_hours(TRY_CAST(regexp_extract(trim(p.f[p.ti + 1]), '^[^ T]+[ T]([0-9]{{1,2}}):', 1) AS INTEGER)) AS hour
    FROM parsed p JOIN classified c USING (line_id) JOIN units u ON p.path = u.path
    WHERE c.reason IS NULL AND u.ui > 0),
e AS (
    SELECT path, hour, unit, count(*) AS readings, avg(pm2_5) AS value
    FROM r WHERE hour IS NOT NULL AND unit <> '' GROUP BY path, hour, unit)
SELECT s.station_id, e.hour, sum(readings) AS readings, count(*) AS units, min(value) AS lowest, max(value) AS highest,
    median(value) AS median, max(value) - min(value) AS spread,
    first(unit ORDER BY value, unit) AS low_unit, first(unit ORDER BY value DESC, unit) AS high_unit
FROM e JOIN stations s ON s.sensor_csv = e.path GROUP BY s.station_id, e.hour
"""
