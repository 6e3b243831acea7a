"""Alerts when a station's air moves into another air-quality band, from live readings as they land.

Each micro-batch adds its readings to a table keyed by station and reading time.
Alerts compare neighbours in that table, so a reading that lands late takes its
place by its own time: it may add an alert, change one or withdraw one. Hence the
order of arrival and the split into triggers never change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.functions.scalars import aqi_band
from sensorcast.plans.ingest import READING_ORDER
from sensorcast.session import source_folder
from sensorcast.sources.payloads import DECODE_CURRENT_READING_SQL, current_readings, current_status, has_reading, written_time
from sensorcast.sources.stores import FeatureTable
from sensorcast.streaming.ingest import process_files

READINGS = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("reading_time", T.TimestampNTZType()), T.StructField("pm2_5", T.DoubleType())])


def readings_table(spark: SparkSession, root: str) -> FeatureTable:
    """All readings that the stream under ``root`` has accepted; per station and time the latest fetch counts."""
    return FeatureTable(spark, root, "live_readings", 1, ["station_id"], "reading_time", READINGS, order=READING_ORDER).ensure()


def rejected_readings(payloads: DataFrame) -> DataFrame:
    """Live responses without a usable reading, with the reason: ``status``, ``no_value`` or ``bad_time``."""
    body = F.col("body")
    reason = (
        F.when(F.coalesce(current_status(body), F.lit("")) != "ok", "status")
        .when(~has_reading(body), "no_value")
        .when(written_time(body).isNull(), "bad_time")
    )
    rows = payloads.where("feed = 'current'").select("payload_id", "station_id", "fetched_at", reason.alias("reason"))
    return rows.where("reason is not null").dropDuplicates(["payload_id"])


def follow_readings(spark: SparkSession, landing: str, root: str, file_pattern: str = "*.parquet", files_per_trigger: int | None = None) -> None:
    """Take in every payload file under ``landing`` that has not been read yet, then stop; a later run resumes here."""
    table = readings_table(spark, root)

    def add(batch: DataFrame, epoch: int) -> None:
        readings = current_readings(batch).where("reading_time is not null")
        written = dt.datetime.now(dt.timezone.utc)
        table.upsert(readings.select("station_id", "reading_time", "pm2_5", *READING_ORDER), epoch, written)
        # A repeated batch writes its own folder again.
        rejected_readings(batch).write.mode("overwrite").parquet(f"{root.rstrip('/')}/rejected_readings/epoch={epoch}")

    process_files(spark, landing, root, add, file_pattern, files_per_trigger)


def band_changes(readings: DataFrame) -> DataFrame:
    """Readings whose band differs from that of the station's reading before; values outside all bands share one, null."""
    before = Window.partitionBy("station_id").orderBy("reading_time")
    rows = readings.withColumn("to_band", aqi_band(F.col("pm2_5")))
    rows = rows.withColumns({"from_band": F.lag("to_band").over(before), "place": F.row_number().over(before)})
    changed = rows.where((F.col("place") > 1) & ~F.col("from_band").eqNullSafe(F.col("to_band")))
    return changed.select("station_id", "reading_time", "from_band", "to_band", "pm2_5")


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that follow from all readings so far."""
    return band_changes(readings_table(spark, root).current(["pm2_5"]))


def band_change_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Follow the landed payloads of ``source`` to their end and return the band changes of every station."""
    root = source_folder(spark, source, "alerts")
    # As a pattern, the path may be a single file or a folder of part files.
    follow_readings(spark, f"{source.rstrip('/')}/payloads.parque[t]", root)
    return stream_alerts(spark, root)


BAND_CHANGE_ALERTS_SQL = f"""
WITH r AS (
    SELECT station_id, reading_time, pm2_5 FROM ({DECODE_CURRENT_READING_SQL}) WHERE reading_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, reading_time ORDER BY fetched_at DESC, payload_id DESC) = 1),
b AS (
    SELECT *, CASE WHEN pm2_5 < 0 OR pm2_5 > 500 THEN NULL WHEN pm2_5 < 50 THEN 'Good' WHEN pm2_5 < 100 THEN 'Moderate'
        WHEN pm2_5 < 150 THEN 'Unhealthy for Some' WHEN pm2_5 < 200 THEN 'Unhealthy'
        WHEN pm2_5 < 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band FROM r),
l AS (
    SELECT station_id, reading_time, pm2_5, band AS to_band, lag(band) OVER w AS from_band, row_number() OVER w AS k
    FROM b WINDOW w AS (PARTITION BY station_id ORDER BY reading_time))
SELECT station_id, reading_time, from_band, to_band, pm2_5 FROM l WHERE k > 1 AND from_band IS DISTINCT FROM to_band
"""
