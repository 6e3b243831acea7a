"""Jobs that carry newly landed data through to the models and the forecasts.

Both first run the backfill, which appends a batch to each version-2 table.
``retrain_after_backfill`` then fits every station anew on what the tables hold.
``refresh_forecasts`` keeps the models of an earlier run and only scores anew.
Stations that a job could not serve are in its report (``sources.reports``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators.series import chronological_split
from sensorcast.plans.feature_view import feature_view, training_data
from sensorcast.plans.ingest import DEFAULT_NOW, UPSERT_DAILY_FEATURES_SQL, UPSERT_DAILY_LABELS_SQL, backfill, feature_store_v2, label_store_v2
from sensorcast.plans.models import (
    AHEAD_DAYS,
    BASELINE,
    DEFAULT_AS_OF,
    baseline_models,
    current_window,
    fit_baseline,
    holdout_summary,
    model_store,
    predict_window,
    reconcile,
    truth_rows,
    write_predictions,
)
from sensorcast.plans.training import COMPLETE_FRAME_SQL, MIN_TRAIN_ROWS, joined_frame
from sensorcast.schemas import FEATURES, LABEL
from sensorcast.session import read_table, source_folder
from sensorcast.sources.reports import save_report


def retrain_after_backfill(spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Append the backfill to both version-2 tables, then fit every station on what they hold.

    The training rows come through the recorded feature view. One row per trained
    station: complete rows now and before this run, features, last training day,
    and the error on the last fifth of its rows. Stations with too few training
    rows are in the job's report. Running again with the same clock and inputs
    adds nothing to the tables. Without any complete row the run stops.
    """
    backfill(spark, source, now)
    labels, features = label_store_v2(spark, source), feature_store_v2(spark, source)
    frame = chronological_split(training_data(spark, feature_view(spark, source, appended=True)))
    store = model_store(spark, source, tables=[features.history(), labels.history()])
    models = fit_baseline(spark, source, frame=frame, store=store)
    if models[0].isEmpty() and frame.isEmpty():
        raise ValueError("the stored tables have no complete rows after the backfill: nothing to train")

    days = frame.groupBy("station_id").agg(
        F.count("*").alias("n"), F.count_if("is_train").alias("train_rows"), F.max(F.when(F.col("is_train"), F.col("date"))).alias("last_train")
    )
    earlier = joined_frame(labels.before(now, [LABEL]), features.before(now, FEATURES))
    earlier = earlier.groupBy("station_id").agg(F.count("*").alias("rows_before"))
    stations = read_table(spark, source, "stations").select("station_id")
    untrained = stations.join(days, "station_id", "left").where(F.coalesce("train_rows", F.lit(0)) < MIN_TRAIN_ROWS)
    reason = F.when(F.col("n").isNull(), "no_rows").otherwise("too_few_rows").alias("reason")
    save_report(spark, source, "retrain_after_backfill", untrained.select("station_id", reason, F.coalesce("n", F.lit(0)).alias("rows")))

    trained = holdout_summary(frame, models).join(days, "station_id").join(earlier, "station_id", "left")
    return trained.select(
        "station_id",
        "rows",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.size("features").alias("feats"),
        "last_train",
        "mae",
    )


def forecast_figures(stations: DataFrame, index: DataFrame, predictions: DataFrame, as_of: dt.date) -> DataFrame:
    """Dashboard figures per station: its hindcast's error, and its first forecast days."""
    day = F.lit(as_of)
    ahead = predictions.where(F.col("date") >= day)
    first = F.slice(F.array_sort(F.collect_list(F.struct("date", "pm2_5_pred"))), 1, AHEAD_DAYS)
    # A station has at most the ten days of the window here.
    ahead = ahead.groupBy("station_id").agg(first.alias("first")).select("station_id", F.size("first").alias("forecast_days"), F.explode("first").alias("f"))
    ahead = ahead.groupBy("station_id").agg(F.max("forecast_days").alias("forecast_days"), F.avg("f.pm2_5_pred").alias("next7_mean"))
    past = predictions.groupBy("station_id").agg(
        F.count_if(F.col("date") < day).alias("hindcast_days"),
        F.count_if((F.col("date") < day) & F.col("pm2_5_true").isNotNull()).alias("truth_days"),
        F.avg(F.abs(F.col("pm2_5_true") - F.col("pm2_5_pred"))).alias("mae"),
        F.max(F.when(F.col("date") == F.date_add(day, 1), F.col("pm2_5_pred"))).alias("tmr"),
    )
    modelled = index.select("station_id", F.lit(True).alias("has_model"))
    joined = stations.select("station_id").join(modelled, "station_id", "left").join(past, "station_id", "left").join(ahead, "station_id", "left")
    return joined.select(
        "station_id",
        F.coalesce("has_model", F.lit(False)).alias("has_model"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("hindcast_days", "truth_days", "forecast_days")),
        "mae",
        "next7_mean",
        "tmr",
    )


def refresh_forecasts(
    spark: SparkSession, source: str, now: dt.datetime = DEFAULT_NOW, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Append the backfill, score every station with the models that an earlier run stored, and return its figures.

    Nothing is fitted again: the models are the last ones learnt from data written
    before ``now``. Only where none are stored, they are first fitted on the landed
    stores. Writes one prediction CSV per station. The report lists for each model
    the saved features that the table lacks, and empty or short forecasts; such a
    station gets null predictions or none, and the others are not held up.
    """
    models = model_store(spark, source).load_before(BASELINE, now) or baseline_models(spark, source)
    backfill(spark, source, now)
    features = feature_store_v2(spark, source).current(FEATURES)
    window = current_window(features, as_of)
    truth = truth_rows(label_store_v2(spark, source).current([LABEL]), as_of)
    folder = f"{source_folder(spark, source, 'predictions')}/refreshed/{as_of.isoformat()}"
    predictions = write_predictions(predict_window(models, window, truth), folder)

    figures = forecast_figures(read_table(spark, source, "stations"), models[0], predictions, as_of)
    figures = save_report(spark, source, "refresh_forecasts/figures", figures)
    missing = reconcile(models[0], features.columns).select("station_id", F.col("missing").alias("missing_features"))
    counted = figures.select("station_id", (F.col("hindcast_days") + F.col("forecast_days") == 0).alias("empty_window"), (F.col("forecast_days") < AHEAD_DAYS).alias("short_forecast"))
    save_report(spark, source, "refresh_forecasts/models", missing.join(counted, "station_id", "left"))
    return figures


# Reference SQL (DuckDB) for the parts that do not depend on a fit, at the default clock.
_AFTER_SQL = f"""
    lab AS ({UPSERT_DAILY_LABELS_SQL}),
    feat AS ({UPSERT_DAILY_FEATURES_SQL}),
    frame AS (
        SELECT l.station_id, l.date, row_number() OVER w AS r, count(*) OVER (PARTITION BY l.station_id) AS n
        FROM lab l JOIN feat f ON l.city = f.city AND l.station_id = f.station_id AND l.date = f.date
        WHERE l.pm2_5 IS NOT NULL AND {" AND ".join(f"f.{c} IS NOT NULL" for c in FEATURES)}
        WINDOW w AS (PARTITION BY l.station_id ORDER BY l.date, l.city))"""

#: All columns of ``retrain_after_backfill`` but the error.
RETRAINED_STATIONS_SQL = f"""
WITH {_AFTER_SQL},
old AS (SELECT station_id, count(*) AS n FROM ({COMPLETE_FRAME_SQL}) GROUP BY station_id)
SELECT f.station_id, max(f.n) AS rows, coalesce(max(old.n), 0) AS rows_before, 16 AS feats,
    max(f.date) FILTER (WHERE f.r <= (4 * f.n) // 5) AS last_train
FROM frame f LEFT JOIN old USING (station_id) GROUP BY f.station_id HAVING max((4 * f.n) // 5) >= 10
"""

#: The station, whether it has a model, and the day counts of ``refresh_forecasts``.
REFRESHED_DAYS_SQL = f"""
WITH lab AS ({UPSERT_DAILY_LABELS_SQL}),
feat AS ({UPSERT_DAILY_FEATURES_SQL}),
model AS (SELECT station_id FROM ({COMPLETE_FRAME_SQL}) GROUP BY station_id HAVING (4 * count(*)) // 5 >= 10),
days AS (
    SELECT DISTINCT f.station_id, f.date, l.pm2_5 IS NOT NULL AND f.date < DATE '2026-04-15' AS known
    FROM feat f JOIN model USING (station_id)
    LEFT JOIN lab l ON l.city = f.city AND l.station_id = f.station_id AND l.date = f.date
    WHERE f.date BETWEEN DATE '2026-04-15' - 14 AND DATE '2026-04-15' + 9)
SELECT s.station_id, m.station_id IS NOT NULL AS has_model,
    count(*) FILTER (WHERE d.date < DATE '2026-04-15') AS hindcast_days,
    count(*) FILTER (WHERE d.known) AS truth_days,
    least(7, count(*) FILTER (WHERE d.date >= DATE '2026-04-15')) AS forecast_days
FROM stations s LEFT JOIN model m USING (station_id) LEFT JOIN days d USING (station_id)
GROUP BY s.station_id, m.station_id
"""
