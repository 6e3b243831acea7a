"""How well the stored models hold up: by days ahead, and by the weeks since they were fitted."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.scalars import nan_to_null, utc_naive
from sensorcast.operators.forest import score_grouped
from sensorcast.plans.models import baseline_models
from sensorcast.plans.training import COMPLETE_FRAME_SQL, TRAINING_SET_SQL, training_set
from sensorcast.schemas import FEATURES, LABEL, ROW_KEY
from sensorcast.session import read_table
from sensorcast.sources.reports import save_report
from sensorcast.sources.stores import CURRENT_LABEL_ROWS_SQL, current_label_rows, landed_store


def issued_rows(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Feature rows as each batch issued them, with ``lead``: days from the station's day of writing to the row's date.

    Rows that a later batch superseded stay; copies within a batch count once.
    Only complete rows for that day or later ones are kept.
    """
    rows = history.withColumns({c: nan_to_null(F.col(c)) for c in FEATURES}).dropDuplicates([*ROW_KEY, "batch_id"])
    rows = rows.join(stations.select("station_id", "timezone"), "station_id")
    issued = F.convert_timezone(F.lit("UTC"), "timezone", utc_naive(F.col("written_at"))).cast("date")
    complete = reduce(and_, (F.col(c).isNotNull() for c in FEATURES))
    rows = rows.withColumn("lead", F.datediff("date", issued)).where(complete & (F.col("lead") >= 0))
    return rows.select(*ROW_KEY, "batch_id", "lead", *FEATURES)


def forecast_error_by_lead(spark: SparkSession, source: str) -> DataFrame:
    """Error of the stored models by days ahead, from the features that each past batch had at hand.

    Later batches revise forecast features to observed ones, so current rows would
    make far days look as good as near ones. Only days after a station's last
    training day count, each once for every batch that issued it.
    """
    index, trees = baseline_models(spark, source)
    issued = issued_rows(landed_store(spark, source, "weather_daily_store").history(), read_table(spark, source, "stations"))
    last = training_set(spark, source).where("is_train").groupBy("station_id").agg(F.max("date").alias("last_train"))
    known = last.join(index.select("station_id"), "station_id", "left_semi")
    truth = current_label_rows(spark, source).where(F.col(LABEL).isNotNull()).select(*ROW_KEY, LABEL)
    rows = issued.join(known, "station_id").where("date > last_train").join(truth, ROW_KEY)
    scored = score_grouped(rows, trees, index, ["station_id", "lead", LABEL])
    return scored.groupBy("lead").agg(
        F.count("*").alias("days"),
        F.count_distinct("station_id").alias("stations"),
        F.avg(F.abs(F.col(LABEL) - F.col("pm2_5_pred"))).alias("mae"),
    )


def station_drift(spark: SparkSession, source: str) -> DataFrame:
    """Error of each station's stored model in every week since its training rows end, and whether to refit it.

    ``naive_mae`` is the error of the mean training label. A model that does worse
    than this constant in its latest week is due for refitting. Nothing is fitted
    here. Stations without a model or without new days are in the job's report.
    """
    index, trees = baseline_models(spark, source)
    frame = training_set(spark, source)
    level = frame.where("is_train").groupBy("station_id").agg(F.avg(LABEL).alias("level"))
    new = frame.where("not is_train").join(index.select("station_id"), "station_id", "left_semi").join(level, "station_id")
    scored = score_grouped(new, trees, index, ["station_id", "date", LABEL, "level"])
    weeks = scored.groupBy("station_id", F.trunc("date", "week").alias("week_start")).agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col(LABEL) - F.col("pm2_5_pred"))).alias("mae"),
        F.avg(F.abs(F.col(LABEL) - F.col("level"))).alias("naive_mae"),
    )
    latest = F.max_by(F.col("mae") > F.col("naive_mae"), "week_start").over(Window.partitionBy("station_id"))
    drift = save_report(spark, source, "station_drift/weeks", weeks.withColumn("refit", latest))

    left_out = frame.select("station_id").distinct().join(drift, "station_id", "left_anti").join(index.select("station_id", F.lit("no_new_days").alias("reason")), "station_id", "left")
    save_report(spark, source, "station_drift", left_out.select("station_id", F.coalesce("reason", F.lit("no_model")).alias("reason")))
    return drift


# Reference SQL (DuckDB) for the columns that do not depend on a fit.
_MODELLED_SQL = f"SELECT station_id FROM ({COMPLETE_FRAME_SQL}) GROUP BY station_id HAVING (4 * count(*)) // 5 >= 10"

FORECAST_LEADS_SQL = f"""
WITH m AS ({_MODELLED_SQL}),
t AS (SELECT station_id, max(date) AS last_train FROM ({TRAINING_SET_SQL}) WHERE is_train GROUP BY station_id),
w AS (SELECT DISTINCT * FROM weather_daily_store),
i AS (
    SELECT w.city, w.station_id, w.date, datediff('day', CAST(timezone(s.timezone, w.written_at) AS DATE), w.date) AS lead
    FROM w JOIN stations s USING (station_id)
    WHERE {" AND ".join(f"w.{c} IS NOT NULL AND NOT isnan(w.{c})" for c in FEATURES)})
SELECT i.lead, count(*) AS days, count(DISTINCT i.station_id) AS stations
FROM i JOIN m USING (station_id) JOIN t USING (station_id)
JOIN ({CURRENT_LABEL_ROWS_SQL}) l ON l.city = i.city AND l.station_id = i.station_id AND l.date = i.date
WHERE i.lead >= 0 AND i.date > t.last_train AND l.pm2_5 IS NOT NULL
GROUP BY i.lead
"""

DRIFT_WEEKS_SQL = f"""
WITH f AS ({TRAINING_SET_SQL}),
c AS (SELECT station_id, avg(pm2_5) AS level FROM f WHERE is_train GROUP BY station_id HAVING count(*) >= 10)
SELECT station_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days, avg(abs(pm2_5 - level)) AS naive_mae
FROM f JOIN c USING (station_id) WHERE NOT is_train GROUP BY ALL
"""
