"""Incremental ingest of landed payloads with Structured Streaming.

Newly landed payload files are read as a stream; each micro-batch decodes the
live readings and daily weather and upserts the version-1 tables, and
quarantines the rejected requests. There is no watermark: late and revised
days must replace earlier values, and they do, because table rows keep the
fetch time and payload id of their reading and the tables resolve on those.
So the order of arrival and the split into triggers never change the result.

Progress is kept in a checkpoint. A micro-batch replayed after a failure
reuses its epoch id as the batch id and rewrites only its own batch folder
with the same rows, so a restart neither loses nor double-counts input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.plans.ingest import READING_ORDER, reading_rows, weather_rows
from sensorcast.schemas import LABELS_V1, PAYLOADS, WEATHER_V1
from sensorcast.session import source_folder
from sensorcast.sources.payloads import reject_requests
from sensorcast.sources.stores import FeatureTable

DAILY_FEEDS = ["current", "daily"]


def stream_tables(spark: SparkSession, root: str) -> tuple[FeatureTable, FeatureTable]:
    """The version-1 label and weather tables kept by a stream under ``root``."""
    labels = FeatureTable(spark, root, "air_quality_daily", 1, ["station_id"], "date", LABELS_V1, order=READING_ORDER)
    weather = FeatureTable(
        spark, root, "weather_daily_forecast", 1, ["station_id"], "date", WEATHER_V1, order=READING_ORDER
    )
    return labels.ensure(), weather.ensure()


def ingest_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    file_pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Process every payload file available under ``landing``, then stop.

    ``root`` holds the checkpoint, the two version-1 tables and the reject
    table; pointing a later run at the same ``root`` resumes where this one
    stopped.
    """
    labels, weather = stream_tables(spark, root)
    rejects_path = f"{root.rstrip('/')}/rejects"

    def upsert(batch: DataFrame, epoch: int) -> None:
        # The micro-batch feeds three writes; keep it once instead of reading its files three times.
        rows = batch.where(F.col("feed").isin(DAILY_FEEDS)).persist()
        try:
            written = dt.datetime.now(dt.timezone.utc)
            labels.upsert(reading_rows(rows), epoch, written)
            weather.upsert(weather_rows(rows), epoch, written)
            rejected = reject_requests(rows).withColumn("batch_id", F.lit(epoch).cast("long"))
            (
                rejected.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(rejects_path)
            )
        finally:
            rows.unpersist()

    process_files(spark, landing, root, upsert, file_pattern, files_per_trigger)


def process_files(
    spark: SparkSession,
    landing: str,
    root: str,
    apply: Callable[[DataFrame, int], None],
    file_pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Give every payload file under ``landing`` that ``root`` has not seen to ``apply``, in batches, then stop."""
    reader = spark.readStream.schema(PAYLOADS).option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current version-1 label table kept by the stream under ``root``."""
    labels, _ = stream_tables(spark, root)
    return labels.current(["pm2_5"]).select("station_id", "date", "pm2_5")


def stream_weather(spark: SparkSession, root: str) -> DataFrame:
    """Current version-1 daily weather table kept by the stream under ``root``."""
    _, weather = stream_tables(spark, root)
    return weather.current(["temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max", "wind_direction_10m_dominant"])


def incremental_ingest_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream the landed payloads of ``source`` into the version-1 tables; return the label table."""
    root = source_folder(spark, source, "stream")
    # As a pattern, the path may be a single file or a folder of part files.
    ingest_stream(spark, f"{source.rstrip('/')}/payloads.parque[t]", root)
    return stream_labels(spark, root)
