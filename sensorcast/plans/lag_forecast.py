"""Seven-day forecasts from the lag model, which feeds on its own predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.operators.forest import score_stepwise
from sensorcast.plans.models import AHEAD_DAYS, DEFAULT_AS_OF, lag_models, scoring_window
from sensorcast.plans.training import COMPLETE_FRAME_SQL, LAG_FEATURES_SQL, complete_frame
from sensorcast.schemas import LABEL, LAG_COLUMNS
from sensorcast.sources.reports import save_report


def starting_lags(frame: DataFrame, as_of: dt.date) -> DataFrame:
    """Per station, its last three labels before ``as_of``, newest first, their number and the newest one's date."""
    newest = Window.partitionBy("station_id").orderBy(F.desc("date"), F.desc("city"))
    ranked = frame.where(F.col("date") < F.lit(as_of)).withColumn("rank", F.row_number().over(newest))
    picked = [F.max(F.when(F.col("rank") == k, F.col(LABEL))).alias(c) for k, c in enumerate(LAG_COLUMNS, 1)]
    recent = ranked.where(F.col("rank") <= len(LAG_COLUMNS)).groupBy("station_id")
    return recent.agg(*picked, F.max("date").alias("last_label"), F.count("*").alias("labels"))


def first_days(window: DataFrame, as_of: dt.date, n: int = AHEAD_DAYS) -> DataFrame:
    """The first ``n`` dates of each station from ``as_of`` on, numbered from 1 as ``step``; missing days are passed over."""
    step = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    return window.where(F.col("date") >= F.lit(as_of)).withColumn("step", step).where(F.col("step") <= n)


def lag_forecast_recursive(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Forecast the first seven days from ``as_of`` on, each predicted day being the next one's newest lag.

    Starts from the last three labels before ``as_of``, whatever their age, and
    uses none after it. The report has one row per modelled station: how many
    starting labels and days it has, and whether it was forecast.
    """
    index, trees = lag_models(spark, source)
    days = first_days(scoring_window(spark, source, as_of), as_of)
    start = starting_lags(complete_frame(spark, source), as_of)
    rows = days.join(start.where(F.col("labels") == len(LAG_COLUMNS)), "station_id").join(index.select("station_id"), "station_id", "left_semi")
    scored = score_stepwise(rows, trees, index, LAG_COLUMNS, ["station_id", "date", "step", "last_label"])

    counted = days.groupBy("station_id").agg(F.count("*").alias("forecast_days"))
    report = index.select("station_id").join(start.select("station_id", "labels"), "station_id", "left").join(counted, "station_id", "left")
    report = report.select("station_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("labels", "forecast_days")))
    status = (
        F.when(F.col("labels") < len(LAG_COLUMNS), "too_few_labels")
        .when(F.col("forecast_days") == 0, "no_days")
        .when(F.col("forecast_days") < AHEAD_DAYS, "short_forecast")
        .otherwise("ok")
    )
    save_report(spark, source, "lag_forecast_recursive", report.withColumn("status", status))
    return scored.select("station_id", "date", "step", *LAG_COLUMNS, "pm2_5_pred", "last_label")


#: The days that are forecast and where their lags start, at the default reference day; what follows depends on the fit.
LAG_FORECAST_DAYS_SQL = f"""
WITH c AS ({COMPLETE_FRAME_SQL}),
m AS (
    SELECT station_id FROM c JOIN (SELECT station_id FROM ({LAG_FEATURES_SQL}) GROUP BY station_id HAVING count(*) >= 12) USING (station_id)
    GROUP BY station_id HAVING (4 * count(*)) // 5 >= 10),
s AS (
    SELECT station_id, max(date) AS last_label FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date DESC, city DESC) AS k FROM c WHERE date < DATE '2026-04-15')
    WHERE k <= 3 GROUP BY station_id HAVING count(*) = 3)
SELECT station_id, date, row_number() OVER (PARTITION BY station_id ORDER BY date) AS step, last_label
FROM (SELECT DISTINCT station_id, date FROM weather_daily_store WHERE date BETWEEN DATE '2026-04-15' AND DATE '2026-04-15' + 9)
JOIN m USING (station_id) JOIN s USING (station_id)
QUALIFY step <= 7
"""
