"""Earlier per-station prediction CSV files, landed one row per physical line.

Each file is ``outputs/<station_id>_predictions.csv`` with the header
``date,pm2_5_pred,pm2_5_true,city,station_id``. Files may have CRLF endings,
a renamed or missing column, quoted cities and bad dates; they are read by
header per file, never with one header for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.scalars import (
    CSV_FIELD_SQL_PATTERN,
    DECIMAL_PATTERN,
    csv_fields,
    parse_decimal,
    parse_iso_date,
    strip_carriage_return,
)
from sensorcast.session import read_table

PATH_PATTERN = r"^outputs/(.+)_predictions\.csv$"


def prediction_path(station_id) -> F.Column:
    """The prediction file of a station (ids are case-sensitive)."""
    return F.concat(F.lit("outputs/"), station_id, F.lit("_predictions.csv"))


def prediction_headers(lines: DataFrame) -> DataFrame:
    """One row per file: positions of the date, prediction and truth columns (exact names)."""
    header = lines.where(F.col("line_no") == 0).select(
        "path", csv_fields(strip_carriage_return(F.col("text"))).alias("names")
    )

    def position(name: str) -> F.Column:
        found = F.array_position(F.col("names"), name)
        return F.when(found > 0, found - 1).cast("int")

    return header.select(
        "path",
        position("date").alias("date_index"),
        position("pm2_5_pred").alias("pred_index"),
        position("pm2_5_true").alias("true_index"),
    ).withColumn("usable", F.col("date_index").isNotNull() & F.col("pred_index").isNotNull())


def classified_prediction_lines(lines: DataFrame) -> DataFrame:
    """Data lines of usable files, each with its parsed fields or marked as dropped."""
    headers = prediction_headers(lines).where(F.col("usable"))
    data = lines.where(F.col("line_no") > 0).join(headers, "path", "inner")
    text = strip_carriage_return(F.col("text"))
    fields = csv_fields(text)
    station = F.regexp_extract(F.col("path"), PATH_PATTERN, 1)
    parsed = data.select(
        "line_id",
        "path",
        "line_no",
        F.when(station != "", station).alias("station_id"),
        (F.trim(text) == "").alias("blank"),
        parse_iso_date(F.get(fields, F.col("date_index"))).alias("date"),
        parse_decimal(F.get(fields, F.col("pred_index"))).alias("pm2_5_pred"),
        F.when(F.col("true_index").isNotNull(), parse_decimal(F.get(fields, F.col("true_index")))).alias(
            "pm2_5_true"
        ),
    )
    return parsed.withColumn("kept", ~F.col("blank") & F.col("date").isNotNull() & F.col("station_id").isNotNull())


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Typed prediction rows; files lacking date or pm2_5_pred and lines with bad dates are skipped."""
    kept = classified_prediction_lines(lines).where(F.col("kept"))
    return kept.select("line_id", "path", "station_id", "date", "pm2_5_pred", "pm2_5_true", "line_no")


def parse_prediction_files(spark: SparkSession, source: str) -> DataFrame:
    """Typed rows of the earlier prediction files of ``source``."""
    rows = parse_predictions(read_table(spark, source, "prediction_lines"))
    return rows.select("line_id", "path", "station_id", "date", "pm2_5_pred", "pm2_5_true")


def file_status(stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Per station: whether its prediction file is missing, unusable or ok, and lines kept or dropped."""
    paths = stations.select("station_id", prediction_path(F.col("station_id")).alias("path"))
    present = lines.select("path").distinct().withColumn("present", F.lit(True))
    headers = prediction_headers(lines).select("path", "usable")
    counts = (
        classified_prediction_lines(lines)
        .groupBy("path")
        .agg(
            F.count_if(F.col("kept")).alias("kept_rows"),
            F.count_if(~F.col("kept")).alias("dropped_rows"),
        )
    )
    joined = paths.join(present, "path", "left").join(headers, "path", "left").join(counts, "path", "left")
    status = (
        F.when(F.col("present").isNull(), "missing")
        .when(F.coalesce(F.col("usable"), F.lit(False)), "ok")
        .otherwise("unusable")
    )
    ok = status == "ok"
    return joined.select(
        "station_id",
        status.alias("status"),
        F.when(ok, F.coalesce("kept_rows", F.lit(0))).otherwise(0).cast("long").alias("kept_rows"),
        F.when(ok, F.coalesce("dropped_rows", F.lit(0))).otherwise(0).cast("long").alias("dropped_rows"),
    )


def prediction_file_status(spark: SparkSession, source: str) -> DataFrame:
    """Per catalogued station, whether its prediction file is missing, unusable or ok."""
    return file_status(read_table(spark, source, "stations"), read_table(spark, source, "prediction_lines"))


# Reference SQL (DuckDB) for the prediction-file readers.
_UNQUOTE_SQL = (
    "CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
)
_FIELDS_SQL = f"list_transform(regexp_extract_all(',' || t, '{CSV_FIELD_SQL_PATTERN}', 1), lambda x: {_UNQUOTE_SQL})"

PREDICTION_BASE_SQL = f"""
pl AS (SELECT line_id, path, line_no, regexp_replace(text, '\\r$', '') AS t FROM prediction_lines),
ph AS (
    SELECT path, nullif(list_position(f, 'date'), 0) - 1 AS di, nullif(list_position(f, 'pm2_5_pred'), 0) - 1 AS pi,
           nullif(list_position(f, 'pm2_5_true'), 0) - 1 AS ti
    FROM (SELECT path, {_FIELDS_SQL} AS f FROM pl WHERE line_no = 0)),
pd AS (
    SELECT l.line_id, l.path, l.line_no, trim(l.t) = '' AS blank, {_FIELDS_SQL} AS f, h.di, h.pi, h.ti,
           nullif(regexp_extract(l.path, '{PATH_PATTERN}', 1), '') AS station_id
    FROM pl l JOIN ph h ON l.path = h.path WHERE l.line_no > 0 AND h.di IS NOT NULL AND h.pi IS NOT NULL),
pv AS (
    SELECT line_id, path, line_no, station_id, blank,
        CASE WHEN regexp_matches(trim(f[di + 1]), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
             THEN TRY_CAST(trim(f[di + 1]) AS DATE) END AS date,
        CASE WHEN regexp_matches(trim(f[pi + 1]), '{DECIMAL_PATTERN}') THEN TRY_CAST(trim(f[pi + 1]) AS DOUBLE) END
            AS pm2_5_pred,
        CASE WHEN ti IS NOT NULL AND regexp_matches(trim(f[ti + 1]), '{DECIMAL_PATTERN}')
             THEN TRY_CAST(trim(f[ti + 1]) AS DOUBLE) END AS pm2_5_true
    FROM pd),
parsed AS (
    SELECT line_id, path, station_id, date, pm2_5_pred, pm2_5_true, line_no FROM pv
    WHERE NOT blank AND date IS NOT NULL AND station_id IS NOT NULL)
"""

PARSE_PREDICTION_FILES_SQL = f"""
WITH {PREDICTION_BASE_SQL}
SELECT line_id, path, station_id, date, pm2_5_pred, pm2_5_true FROM parsed
"""

PREDICTION_FILE_STATUS_SQL = f"""
WITH {PREDICTION_BASE_SQL},
st AS (SELECT station_id, 'outputs/' || station_id || '_predictions.csv' AS path FROM stations),
present AS (SELECT DISTINCT path FROM prediction_lines),
kept AS (SELECT path, count(*) AS n FROM parsed GROUP BY path),
dropped AS (SELECT path, count(*) AS n FROM pv WHERE blank OR date IS NULL OR station_id IS NULL GROUP BY path)
SELECT st.station_id,
    CASE WHEN present.path IS NULL THEN 'missing'
         WHEN ph.di IS NOT NULL AND ph.pi IS NOT NULL THEN 'ok' ELSE 'unusable' END AS status,
    CASE WHEN present.path IS NOT NULL AND ph.di IS NOT NULL AND ph.pi IS NOT NULL THEN coalesce(kept.n, 0) ELSE 0 END
        AS kept_rows,
    CASE WHEN present.path IS NOT NULL AND ph.di IS NOT NULL AND ph.pi IS NOT NULL THEN coalesce(dropped.n, 0) ELSE 0 END
        AS dropped_rows
FROM st LEFT JOIN present ON st.path = present.path LEFT JOIN ph ON st.path = ph.path
LEFT JOIN kept ON st.path = kept.path LEFT JOIN dropped ON st.path = dropped.path
"""
