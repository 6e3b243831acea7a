"""Training frames: stored labels joined to stored features, split and lagged.

The label and feature stores are resolved to their current rows, joined on
(city, station_id, date), cut to complete rows and split per station by date.
Everything is keyed by station, so one plan serves every station at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.functions.scalars import train_cutoff
from sensorcast.operators.joins import join_labels_features
from sensorcast.operators.series import add_row_lags, chronological_split, last_n_dates as _last_n
from sensorcast.schemas import FEATURES, LABEL, LAG_COLUMNS, ROW_KEY
from sensorcast.sources.stores import (
    CURRENT_FEATURE_ROWS_SQL,
    CURRENT_LABEL_ROWS_SQL,
    current_feature_rows,
    current_label_rows,
)

# Eligibility thresholds (training rows needed to fit, or to compare, a model).
MIN_TRAIN_ROWS = 10
MIN_COMPARE_ROWS = 12
MIN_LAG_ROWS = 12


def numeric_features(df: DataFrame, exclude: Sequence[str] = (LABEL,)) -> list[str]:
    """Numeric columns in schema order, minus ``exclude`` and the row key; booleans are not numeric."""
    skip = set(exclude) | set(ROW_KEY) | {"row_in_station", "is_train"}
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def station_whitelist(df: DataFrame, stations: Sequence[str] | None) -> DataFrame:
    """Keep the listed stations; an empty or absent list keeps all."""
    if not stations:
        return df
    return df.where(F.col("station_id").isin(list(stations)))


def joined_frame(labels: DataFrame, features: DataFrame, stations: Sequence[str] | None = None) -> DataFrame:
    """Current labels inner-joined to current features, complete rows only."""
    lab = station_whitelist(labels.select(*ROW_KEY, LABEL), stations)
    feat = station_whitelist(features.select(*ROW_KEY, *FEATURES), stations)
    joined = join_labels_features(lab, feat)
    return joined.na.drop(subset=[LABEL, *FEATURES]).select(*ROW_KEY, LABEL, *FEATURES)


def complete_frame(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Current labels joined to current features of ``source``, complete rows only."""
    labels = current_label_rows(spark, source)
    features = current_feature_rows(spark, source)
    return joined_frame(labels, features, stations)


def training_set(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Per-station training frame with ``row_in_station`` and the 80/20 ``is_train`` flag."""
    frame = chronological_split(complete_frame(spark, source, stations))
    return frame.withColumn("row_in_station", F.col("row_in_station").cast("int"))


def lag_frame(frame: DataFrame) -> DataFrame:
    """Complete rows plus three previous-row labels, re-split 80/20 on the shorter frame."""
    lagged = add_row_lags(frame.drop("row_in_station", "is_train"))
    return chronological_split(lagged).drop("row_in_station")


def lag_features(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Training frame with ``pm2_5_lag1..3`` (previous rows, gaps bridged) and a fresh split."""
    out = lag_frame(complete_frame(spark, source, stations))
    return out.select(*ROW_KEY, LABEL, *LAG_COLUMNS, "is_train")


def eligibility(frame: DataFrame, lagged: DataFrame) -> DataFrame:
    """Row counts deciding whether a station can train and whether it can be compared."""
    n = frame.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    m = lagged.groupBy("station_id").agg(F.count(F.lit(1)).alias("lag_rows"))
    out = n.join(m, "station_id", "left").withColumn("lag_rows", F.coalesce("lag_rows", F.lit(0)).cast("long"))
    out = out.withColumn("train_rows", train_cutoff(F.col("rows"))).withColumn(
        "test_rows", F.col("rows") - F.col("train_rows")
    )
    return out.select(
        "station_id",
        F.col("rows").cast("long"),
        "train_rows",
        F.col("test_rows").cast("long"),
        "lag_rows",
        (F.col("train_rows") >= MIN_TRAIN_ROWS).alias("can_train"),
        ((F.col("train_rows") >= MIN_COMPARE_ROWS) & (F.col("test_rows") >= 1)).alias("can_compare"),
        (F.col("lag_rows") >= MIN_LAG_ROWS).alias("lag_ok"),
    )


def training_eligibility(spark: SparkSession, source: str) -> DataFrame:
    """Per station, the row counts that decide training and comparison."""
    frame = complete_frame(spark, source)
    return eligibility(frame, add_row_lags(frame))


def last_n_dates(spark: SparkSession, source: str, n: int = 14) -> DataFrame:
    """Each station's last ``n`` distinct training-frame dates, rank 1 latest."""
    return _last_n(complete_frame(spark, source), n)


def coverage(labels: DataFrame, features: DataFrame) -> DataFrame:
    """First date, last date and day count of labels, features and their overlap, per station."""
    lab = labels.where(F.col(LABEL).isNotNull()).select("city", "station_id", "date").distinct()
    feat = features.select("city", "station_id", "date").distinct()
    both = lab.join(feat, ["city", "station_id", "date"], "inner")

    def summary(df: DataFrame, prefix: str) -> DataFrame:
        days = df.select("station_id", "date").distinct()
        return days.groupBy("station_id").agg(
            F.min("date").alias(f"{prefix}_first"),
            F.max("date").alias(f"{prefix}_last"),
            F.count(F.lit(1)).alias(f"{prefix}_days"),
        )

    stations = lab.select("station_id").union(feat.select("station_id")).distinct()
    out = stations
    for df, prefix in ((lab, "label"), (feat, "feature"), (both, "overlap")):
        out = out.join(summary(df, prefix), "station_id", "left")
    return out.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("label_days", "feature_days", "overlap_days")}
    ).select(
        "station_id",
        "label_first",
        "label_last",
        "label_days",
        "feature_first",
        "feature_last",
        "feature_days",
        "overlap_first",
        "overlap_last",
        "overlap_days",
    )


def store_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per station, the date range and day count of labels, features and their overlap."""
    labels = current_label_rows(spark, source)
    features = current_feature_rows(spark, source)
    return coverage(labels, features)


def date_spine(spark: SparkSession, source: str) -> DataFrame:
    """Every day from each station's first to last current label, flagging days without one."""
    labels = current_label_rows(spark, source)
    days = labels.where(F.col(LABEL).isNotNull()).select("station_id", "date").distinct()
    bounds = days.groupBy("station_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = bounds.select("station_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    marked = days.withColumn("has_label", F.lit(True))
    return spine.join(marked, ["station_id", "date"], "left").select(
        "station_id", "date", F.coalesce("has_label", F.lit(False)).alias("has_label")
    )


# Reference SQL (DuckDB) for the frames above.
_FEATURE_LIST = ", ".join(f"f.{c}" for c in FEATURES)
_COMPLETE = " AND ".join(f"f.{c} IS NOT NULL" for c in FEATURES)

COMPLETE_FRAME_SQL = f"""
WITH lab AS ({CURRENT_LABEL_ROWS_SQL}),
     feat AS ({CURRENT_FEATURE_ROWS_SQL})
SELECT l.city, l.station_id, l.date, l.pm2_5, {_FEATURE_LIST}
FROM lab l JOIN feat f ON l.city = f.city AND l.station_id = f.station_id AND l.date = f.date
WHERE l.pm2_5 IS NOT NULL AND {_COMPLETE}
"""

TRAINING_SET_SQL = f"""
WITH frame AS ({COMPLETE_FRAME_SQL}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date, city) AS row_in_station,
           count(*) OVER (PARTITION BY station_id) AS n
    FROM frame)
SELECT * EXCLUDE (n), row_in_station <= (4 * n) // 5 AS is_train FROM numbered
"""

LAG_FEATURES_SQL = f"""
WITH frame AS ({COMPLETE_FRAME_SQL}),
lagged AS (
    SELECT city, station_id, date, pm2_5,
        lag(pm2_5, 1) OVER w AS pm2_5_lag1,
        lag(pm2_5, 2) OVER w AS pm2_5_lag2,
        lag(pm2_5, 3) OVER w AS pm2_5_lag3
    FROM frame WINDOW w AS (PARTITION BY station_id ORDER BY date, city)),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date, city) AS r,
           count(*) OVER (PARTITION BY station_id) AS m
    FROM lagged WHERE pm2_5_lag1 IS NOT NULL AND pm2_5_lag2 IS NOT NULL AND pm2_5_lag3 IS NOT NULL)
SELECT city, station_id, date, pm2_5, pm2_5_lag1, pm2_5_lag2, pm2_5_lag3, r <= (4 * m) // 5 AS is_train
FROM kept
"""

TRAINING_ELIGIBILITY_SQL = f"""
WITH n AS (SELECT station_id, count(*) AS rows FROM ({COMPLETE_FRAME_SQL}) GROUP BY station_id),
m AS (SELECT station_id, count(*) AS lag_rows FROM ({LAG_FEATURES_SQL}) GROUP BY station_id),
c AS (
    SELECT n.station_id, n.rows, (4 * n.rows) // 5 AS train_rows,
           n.rows - (4 * n.rows) // 5 AS test_rows, coalesce(m.lag_rows, 0) AS lag_rows
    FROM n LEFT JOIN m USING (station_id))
SELECT station_id, rows, train_rows, test_rows, lag_rows,
       train_rows >= 10 AS can_train, train_rows >= 12 AND test_rows >= 1 AS can_compare,
       lag_rows >= 12 AS lag_ok
FROM c
"""

LAST_N_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT station_id, date FROM ({COMPLETE_FRAME_SQL})),
r AS (SELECT station_id, date, row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rank FROM d)
SELECT station_id, rank, date FROM r WHERE rank <= 14
"""

STORE_COVERAGE_SQL = f"""
WITH lab AS (SELECT DISTINCT city, station_id, date FROM ({CURRENT_LABEL_ROWS_SQL}) WHERE pm2_5 IS NOT NULL),
feat AS (SELECT DISTINCT city, station_id, date FROM ({CURRENT_FEATURE_ROWS_SQL})),
both_ AS (SELECT l.* FROM lab l JOIN feat f USING (city, station_id, date)),
ls AS (SELECT station_id, min(date) AS label_first, max(date) AS label_last, count(DISTINCT date) AS label_days
       FROM lab GROUP BY station_id),
fs AS (SELECT station_id, min(date) AS feature_first, max(date) AS feature_last, count(DISTINCT date) AS feature_days
       FROM feat GROUP BY station_id),
os AS (SELECT station_id, min(date) AS overlap_first, max(date) AS overlap_last, count(DISTINCT date) AS overlap_days
       FROM both_ GROUP BY station_id),
st AS (SELECT station_id FROM lab UNION SELECT station_id FROM feat)
SELECT st.station_id, label_first, label_last, coalesce(label_days, 0) AS label_days,
       feature_first, feature_last, coalesce(feature_days, 0) AS feature_days,
       overlap_first, overlap_last, coalesce(overlap_days, 0) AS overlap_days
FROM st LEFT JOIN ls USING (station_id) LEFT JOIN fs USING (station_id) LEFT JOIN os USING (station_id)
"""

DATE_SPINE_SQL = f"""
WITH d AS (SELECT DISTINCT station_id, date FROM ({CURRENT_LABEL_ROWS_SQL}) WHERE pm2_5 IS NOT NULL),
b AS (SELECT station_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY station_id),
s AS (SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT s.station_id, s.date, d.date IS NOT NULL AS has_label
FROM s LEFT JOIN d ON s.station_id = d.station_id AND s.date = d.date
"""
