"""Evaluation and dashboard figures from earlier prediction files.

All figures are computed per station from parsed prediction rows; ordering
within a station uses windows partitioned by station, whose groups hold one
file's lines (a few weeks of days).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.scalars import aqi_band, utc_text
from sensorcast.operators.latest import first_per_key
from sensorcast.plans.ingest import DEFAULT_NOW
from sensorcast.session import read_table
from sensorcast.sources.prediction_files import (
    PREDICTION_BASE_SQL,
    parse_predictions,
    prediction_path,
)

DEFAULT_AS_OF = dt.date(2026, 4, 20)
HINDCAST_DAYS = 14
FORECAST_DAYS = 7


def _rows(spark: SparkSession, source: str) -> DataFrame:
    return parse_predictions(read_table(spark, source, "prediction_lines"))


def tag_horizon(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """phase = hindcast for dates up to as_of - 1, forecast from as_of on."""
    phase = F.when(F.col("date") <= F.date_sub(F.lit(as_of), 1), "hindcast").otherwise("forecast")
    return rows.withColumn("phase", phase)


def split_horizon(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each parsed prediction row tagged hindcast (before as_of) or forecast (from as_of on)."""
    tagged = tag_horizon(_rows(spark, source), as_of)
    return tagged.select("line_id", "station_id", "date", "phase", "pm2_5_pred", "pm2_5_true")


def horizon_counts(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, n: int = FORECAST_DAYS
) -> DataFrame:
    """Hindcast rows, those with truth, and forecast days (capped at n) per station."""
    rows = _rows(spark, source)
    hind = F.col("date") <= F.date_sub(F.lit(as_of), 1)
    counts = rows.groupBy("station_id").agg(
        F.count_if(hind).alias("hindcast_rows"),
        F.count_if(hind & F.col("pm2_5_true").isNotNull()).alias("with_truth"),
        F.count_distinct(F.when(F.col("date") >= F.lit(as_of), F.col("date"))).alias("_days"),
    )
    forecast = F.least(F.col("_days"), F.lit(n)).cast("long")
    return counts.select(
        "station_id",
        F.col("hindcast_rows").cast("long"),
        F.col("with_truth").cast("long"),
        forecast.alias("forecast_rows"),
        (forecast < n).alias("short_forecast"),
    )


def hindcast_mae(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean absolute error of earlier predictions over each station's hindcast days with truth."""
    rows = _rows(spark, source)
    usable = (
        (F.col("date") <= F.date_sub(F.lit(as_of), 1))
        & F.col("pm2_5_true").isNotNull()
        & F.col("pm2_5_pred").isNotNull()
    )
    err = F.when(usable, F.abs(F.col("pm2_5_true") - F.col("pm2_5_pred")))
    return rows.groupBy("station_id").agg(
        F.count_if(usable).cast("long").alias("rows"), F.avg(err).alias("mae")
    )


def forecast_head(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, n: int = FORECAST_DAYS
) -> DataFrame:
    """The first n prediction rows on or after as_of per station, by date then line."""
    rows = _rows(spark, source).where(F.col("date") >= F.lit(as_of))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("station_id").orderBy("date", "line_id")))
    return ranked.where(F.col("rank") <= n).select(
        "station_id", F.col("rank").cast("int"), "date", "pm2_5_pred"
    )


def hindcast_tail(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, n: int = HINDCAST_DAYS
) -> DataFrame:
    """The last n prediction rows before as_of per station; rank 1 is the latest."""
    rows = _rows(spark, source).where(F.col("date") <= F.date_sub(F.lit(as_of), 1))
    order = Window.partitionBy("station_id").orderBy(F.col("date").desc(), F.col("line_id").desc())
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "station_id", F.col("rank").cast("int"), "date", "pm2_5_pred", "pm2_5_true"
    )


def aqi_band_counts(spark: SparkSession, source: str) -> DataFrame:
    """Predicted values per station and air-quality band (null band included)."""
    rows = _rows(spark, source).where(F.col("pm2_5_pred").isNotNull())
    return rows.groupBy("station_id", aqi_band(F.col("pm2_5_pred")).alias("band")).agg(
        F.count(F.lit(1)).alias("predictions")
    )


def summarize(stations: DataFrame, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """mae over all rows with truth, next7_mean, and tmr, for every catalogued station."""
    ahead = rows.where(F.col("date") >= F.lit(as_of)).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("station_id").orderBy("date", "line_no"))
    )
    next7 = ahead.where(F.col("_rank") <= FORECAST_DAYS).groupBy("station_id").agg(
        F.avg("pm2_5_pred").alias("next7_mean")
    )
    tomorrow = first_per_key(
        rows.where(F.col("date") == F.date_add(F.lit(as_of), 1)), ["station_id"], ["line_no"], ["pm2_5_pred"]
    ).select("station_id", F.col("pm2_5_pred").alias("tmr"))
    err = F.abs(F.col("pm2_5_true") - F.col("pm2_5_pred"))
    mae = rows.groupBy("station_id").agg(F.avg(err).alias("mae"))
    files = stations.select("station_id", prediction_path(F.col("station_id")).alias("path"))
    return (
        files.join(mae, "station_id", "left")
        .join(next7, "station_id", "left")
        .join(tomorrow, "station_id", "left")
        .select("station_id", "mae", "next7_mean", "tmr")
    )


def station_dashboard_summary(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard figures per catalogued station; a missing or unusable file gives null figures."""
    rows = _rows(spark, source)
    stations = read_table(spark, source, "stations")
    # Rows count for a station only through its own file name.
    own = rows.join(
        stations.select("station_id", prediction_path(F.col("station_id")).alias("path")), ["station_id", "path"]
    )
    return summarize(stations, own, as_of)


def chart_rows(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Long plot rows: hindcast and forecast series per station, with the band of each value."""
    once = first_per_key(rows, ["station_id", "date"], ["line_no", "line_id"], ["pm2_5_pred", "pm2_5_true"])
    hind = once.where(F.col("date") <= F.date_sub(F.lit(as_of), 1)).withColumn(
        "_r", F.row_number().over(Window.partitionBy("station_id").orderBy(F.col("date").desc()))
    )
    hind = hind.where(F.col("_r") <= HINDCAST_DAYS).withColumn("phase", F.lit("hindcast"))
    fore = once.where(F.col("date") >= F.lit(as_of)).withColumn(
        "_r", F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    )
    fore = fore.where(F.col("_r") <= FORECAST_DAYS).withColumn("phase", F.lit("forecast"))
    both = hind.unionByName(fore)
    pred = both.select("station_id", "phase", F.lit("pred").alias("series"), "date", F.col("pm2_5_pred").alias("value"))
    truth = both.where((F.col("phase") == "hindcast") & F.col("pm2_5_true").isNotNull()).select(
        "station_id", "phase", F.lit("true").alias("series"), "date", F.col("pm2_5_true").alias("value")
    )
    out = pred.unionByName(truth)
    return out.withColumn("band", aqi_band(F.col("value")))


def chart_series(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Plot rows of the earlier prediction files: hindcast and forecast series with bands."""
    return chart_rows(_rows(spark, source), as_of)


def format_figures(summary: DataFrame, stations: DataFrame, now: dt.datetime) -> DataFrame:
    """Display text: MAE to two decimals (binary value rounded to nearest) or an en dash."""
    names = stations.select("station_id", "display_name")
    return summary.join(names, "station_id", "left").select(
        "station_id",
        F.coalesce(F.col("display_name"), F.col("station_id")).alias("display_name"),
        F.coalesce(F.expr("format_number(mae, '0.00')"), F.lit("–")).alias("mae_text"),
        F.lit(utc_text(now)).alias("updated"),
    )


def format_summary(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Dashboard figures as display text, one row per catalogued station."""
    stations = read_table(spark, source, "stations")
    return format_figures(station_dashboard_summary(spark, source, as_of), stations, now)


# Reference SQL (DuckDB) for the dashboard figures, at the default reference day.
_AS_OF_SQL = "DATE '2026-04-20'"

SPLIT_HORIZON_SQL = f"""
WITH {PREDICTION_BASE_SQL}
SELECT line_id, station_id, date, CASE WHEN date <= {_AS_OF_SQL} - 1 THEN 'hindcast' ELSE 'forecast' END AS phase,
       pm2_5_pred, pm2_5_true
FROM parsed
"""

HORIZON_COUNTS_SQL = f"""
WITH {PREDICTION_BASE_SQL}
SELECT station_id, count(*) FILTER (WHERE date <= {_AS_OF_SQL} - 1) AS hindcast_rows,
    count(*) FILTER (WHERE date <= {_AS_OF_SQL} - 1 AND pm2_5_true IS NOT NULL) AS with_truth,
    least(count(DISTINCT date) FILTER (WHERE date >= {_AS_OF_SQL}), 7) AS forecast_rows,
    least(count(DISTINCT date) FILTER (WHERE date >= {_AS_OF_SQL}), 7) < 7 AS short_forecast
FROM parsed GROUP BY station_id
"""

HINDCAST_MAE_SQL = f"""
WITH {PREDICTION_BASE_SQL}
SELECT station_id,
    count(*) FILTER (WHERE date <= {_AS_OF_SQL} - 1 AND pm2_5_true IS NOT NULL AND pm2_5_pred IS NOT NULL) AS rows,
    avg(abs(pm2_5_true - pm2_5_pred)) FILTER (WHERE date <= {_AS_OF_SQL} - 1) AS mae
FROM parsed GROUP BY station_id
"""

FORECAST_HEAD_SQL = f"""
WITH {PREDICTION_BASE_SQL},
r AS (SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY date, line_id) AS rank, date, pm2_5_pred
      FROM parsed WHERE date >= {_AS_OF_SQL})
SELECT station_id, CAST(rank AS INTEGER) AS rank, date, pm2_5_pred FROM r WHERE rank <= 7
"""

HINDCAST_TAIL_SQL = f"""
WITH {PREDICTION_BASE_SQL},
r AS (SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY date DESC, line_id DESC) AS rank,
             date, pm2_5_pred, pm2_5_true
      FROM parsed WHERE date <= {_AS_OF_SQL} - 1)
SELECT station_id, CAST(rank AS INTEGER) AS rank, date, pm2_5_pred, pm2_5_true FROM r WHERE rank <= 14
"""

_BAND_SQL = """CASE WHEN {v} >= 0 AND {v} < 50 THEN 'Good' WHEN {v} >= 50 AND {v} < 100 THEN 'Moderate'
    WHEN {v} >= 100 AND {v} < 150 THEN 'Unhealthy for Some' WHEN {v} >= 150 AND {v} < 200 THEN 'Unhealthy'
    WHEN {v} >= 200 AND {v} < 300 THEN 'Very Unhealthy' WHEN {v} >= 300 AND {v} <= 500 THEN 'Hazardous' END"""

AQI_BAND_COUNTS_SQL = f"""
WITH {PREDICTION_BASE_SQL}
SELECT station_id, {_BAND_SQL.format(v="pm2_5_pred")} AS band, count(*) AS predictions
FROM parsed WHERE pm2_5_pred IS NOT NULL GROUP BY ALL
"""

STATION_DASHBOARD_SUMMARY_SQL = f"""
WITH {PREDICTION_BASE_SQL},
own AS (SELECT p.* FROM parsed p JOIN stations s
        ON p.station_id = s.station_id AND p.path = 'outputs/' || s.station_id || '_predictions.csv'),
m AS (SELECT station_id, avg(abs(pm2_5_true - pm2_5_pred)) AS mae FROM own GROUP BY station_id),
a AS (SELECT station_id, pm2_5_pred, row_number() OVER (PARTITION BY station_id ORDER BY date, line_no) AS r
      FROM own WHERE date >= {_AS_OF_SQL}),
n AS (SELECT station_id, avg(pm2_5_pred) AS next7_mean FROM a WHERE r <= 7 GROUP BY station_id),
t AS (SELECT station_id, arg_min(pm2_5_pred, line_no) AS tmr FROM own WHERE date = {_AS_OF_SQL} + 1 GROUP BY station_id)
SELECT s.station_id, m.mae, n.next7_mean, t.tmr
FROM stations s LEFT JOIN m USING (station_id) LEFT JOIN n USING (station_id) LEFT JOIN t USING (station_id)
"""

CHART_SERIES_SQL = f"""
WITH {PREDICTION_BASE_SQL},
once AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY line_no, line_id) = 1),
h AS (SELECT *, 'hindcast' AS phase FROM once WHERE date <= {_AS_OF_SQL} - 1
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC) <= 14),
f AS (SELECT *, 'forecast' AS phase FROM once WHERE date >= {_AS_OF_SQL}
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date) <= 7),
b AS (SELECT * FROM h UNION ALL SELECT * FROM f),
s AS (SELECT station_id, phase, 'pred' AS series, date, pm2_5_pred AS value FROM b
      UNION ALL
      SELECT station_id, phase, 'true' AS series, date, pm2_5_true AS value FROM b
      WHERE phase = 'hindcast' AND pm2_5_true IS NOT NULL)
SELECT *, {_BAND_SQL.format(v="value")} AS band FROM s
"""

FORMAT_SUMMARY_SQL = f"""
WITH f AS ({STATION_DASHBOARD_SUMMARY_SQL})
SELECT f.station_id, coalesce(s.display_name, f.station_id) AS display_name,
    CASE WHEN f.mae IS NULL THEN '–' ELSE printf('%.2f', f.mae) END AS mae_text,
    '2026-05-01T00:00:00Z' AS updated
FROM f JOIN stations s USING (station_id)
"""
