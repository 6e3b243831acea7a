"""Column names and table schemas shared by every job.

The value lists below must match the feeds and files they describe, so they are
written out in full and in their natural order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Hourly variables of the air-quality feed, in feed order.
AIR_VARIABLES = [
    "pm2_5",
    "pm10",
    "ozone",
    "nitrogen_dioxide",
    "carbon_monoxide",
    "sulphur_dioxide",
    "us_aqi",
]

# Hourly variables of the weather feed, in feed order.
WEATHER_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "precipitation",
    "pressure_msl",
    "visibility",
]

HOURLY_VARIABLES = AIR_VARIABLES + WEATHER_VARIABLES

# The 16 stored daily features (version 2), in stored order.
FEATURES = [
    "pm2_5_mean",
    "pm2_5_max",
    "pm10_mean",
    "ozone_mean",
    "nitrogen_dioxide_mean",
    "carbon_monoxide_mean",
    "sulphur_dioxide_mean",
    "us_aqi_mean",
    "temperature_2m_mean",
    "relative_humidity_2m_mean",
    "dew_point_2m_mean",
    "wind_speed_10m_mean",
    "wind_direction_10m_mean",
    "precipitation_sum",
    "pressure_msl_mean",
    "visibility_mean",
]

# Provider-aggregated values of the daily weather feed (version-1 table).
DAILY_WEATHER_VARIABLES = [
    "temperature_2m_mean",
    "precipitation_sum",
    "wind_speed_10m_max",
    "wind_direction_10m_dominant",
]

# Header names accepted for the time column of a sensor CSV (after trim and lower-case).
TIME_ALIASES = ["time", "timestamp", "datetime", "date", "日期", "时间"]

# Header names accepted for the PM2.5 column of a sensor CSV (after trim and lower-case).
PM25_ALIASES = ["pm2.5", "pm2_5", "pm25", "pm 2.5", "pm-2.5", "pm₂.₅", "pm₂.5"]

LABEL = "pm2_5"
LAG_COLUMNS = ["pm2_5_lag1", "pm2_5_lag2", "pm2_5_lag3"]
ROW_KEY = ["city", "station_id", "date"]

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("sensor_csv", T.StringType()),
        T.StructField("api_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("api_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_BATCH_FIELDS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
]

FEATURE_STORE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + _BATCH_FIELDS
)

LABEL_STORE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pm2_5", T.DoubleType()),
    ]
    + _BATCH_FIELDS
)

# Version-1 tables written by the daily increment.
LABELS_V1 = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pm2_5", T.DoubleType()),
    ]
)

WEATHER_V1 = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(v, T.DoubleType()) for v in DAILY_WEATHER_VARIABLES]
    + [T.StructField("station_id", T.StringType())]
)

TABLE_SCHEMAS = {
    "stations": STATIONS,
    "sensor_lines": LINES,
    "prediction_lines": LINES,
    "payloads": PAYLOADS,
    "weather_daily_store": FEATURE_STORE,
    "pm25_daily_store": LABEL_STORE,
}
