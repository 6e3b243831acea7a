"""The station dimension shared by every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.session import read_table


def registry(stations: DataFrame) -> DataFrame:
    """One row per station; ids stay case-sensitive, so ids differing in case are distinct."""
    return stations.select(
        "station_id",
        "city",
        "lat",
        "lon",
        "timezone",
        F.col("sensor_csv").isNotNull().alias("has_label_source"),
        F.col("api_id").isNotNull().alias("has_live_feed"),
        "api_id",
        "display_name",
    )


def station_registry(spark: SparkSession, source: str) -> DataFrame:
    """The station dimension of ``source``."""
    return registry(read_table(spark, source, "stations"))


STATION_REGISTRY_SQL = """
SELECT station_id, city, lat, lon, timezone, sensor_csv IS NOT NULL AS has_label_source,
       api_id IS NOT NULL AS has_live_feed, api_id, display_name
FROM stations
"""
