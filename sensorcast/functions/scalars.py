"""Column expressions used across the jobs. All of them stay inside the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its leading comma: a double-quoted field (with "" as an
# escaped quote) or a run of non-commas. Lines get a comma prepended, so every
# field, the first and empty ones included, follows exactly one comma.
# The possessive quantifiers never go back, so a long quoted field takes no stack.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
# The same for SQL engines whose expressions have no possessive quantifiers.
CSV_FIELD_SQL_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'

# A plain decimal number, optionally signed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A written calendar date (yyyy-MM-dd or yyyy/M/d), then an optional time and offset.
SENSOR_TIME_PATTERN = (
    r"^([0-9]{4}(?:-[0-9]{2}-[0-9]{2}|/[0-9]{1,2}/[0-9]{1,2}))"
    r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def nan_to_null(col: Column) -> Column:
    """NaN becomes SQL NULL, so that averages and maxima skip it."""
    return F.nanvl(col, F.lit(None).cast("double"))


def csv_fields(text: Column) -> Column:
    """Split one CSV line into its fields, honouring double quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def strip_carriage_return(text: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(text, r"\r$", "")


def parse_decimal(text: Column) -> Column:
    """A plain decimal number as a double; anything else (NaN, 12d, '-', empty) is null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_sensor_day(text: Column) -> Column:
    """Calendar day as written in a sensor time field; the offset is ignored.

    Accepts yyyy-MM-dd or yyyy/M/d, optionally followed by a time (space or T)
    and an offset. Impossible dates such as 2026-02-30 give null. One regular
    expression both checks the whole field and captures its date part.
    """
    written = F.regexp_extract(F.trim(text), SENSOR_TIME_PATTERN, 1)
    parts = F.split(F.translate(written, "/", "-"), "-")
    iso = F.concat_ws("-", F.get(parts, 0), F.lpad(F.get(parts, 1), 2, "0"), F.lpad(F.get(parts, 2), 2, "0"))
    return F.when(written != "", iso.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """A strict yyyy-MM-dd date; other text gives null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def local_day(ts: Column) -> Column:
    """Calendar day of a wall-clock timestamp, without any zone change."""
    return ts.cast("timestamp_ntz").cast("date")


def utc_naive(ts: Column) -> Column:
    """An instant as a UTC wall clock without zone, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def station_today(now: dt.datetime, zone: Column) -> Column:
    """Today's date in each station's zone, for an explicit UTC instant ``now``."""
    utc = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.convert_timezone(F.lit("UTC"), zone, F.lit(utc).cast("timestamp_ntz")).cast("date")


def aqi_band(value: Column) -> Column:
    """Air-quality band of a value, as the charts shade them; null outside 0-500."""
    return (
        F.when((value >= 0) & (value < 50), "Good")
        .when((value >= 50) & (value < 100), "Moderate")
        .when((value >= 100) & (value < 150), "Unhealthy for Some")
        .when((value >= 150) & (value < 200), "Unhealthy")
        .when((value >= 200) & (value < 300), "Very Unhealthy")
        .when((value >= 300) & (value <= 500), "Hazardous")
    )


def train_cutoff(n: Column) -> Column:
    """floor(0.8 * n) in exact integer arithmetic."""
    return F.floor((n * F.lit(4)) / F.lit(5)).cast("long")


def utc_text(now: dt.datetime) -> str:
    """An instant as yyyy-MM-ddTHH:mm:ssZ in UTC."""
    return now.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
