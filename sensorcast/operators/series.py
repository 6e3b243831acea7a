"""Per-station series operators: chronological split, row lags, last dates.

Every window here is partitioned by station over daily rows, so a window task
holds one station's days (hundreds to a few thousand rows), never a hot group:
the super-site's many readings per hour are rolled up before they get here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.scalars import train_cutoff
from sensorcast.schemas import LABEL


def chronological_split(
    df: DataFrame,
    by: str = "station_id",
    order: Sequence[str] = ("date", "city"),
) -> DataFrame:
    """Number rows per station by date and mark the first floor(0.8 n) as training rows."""
    ordered = Window.partitionBy(by).orderBy(*order)
    whole = Window.partitionBy(by)
    return (
        df.withColumn("row_in_station", F.row_number().over(ordered))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("is_train", F.col("row_in_station") <= train_cutoff(F.col("_n")))
        .drop("_n")
    )


def add_row_lags(
    df: DataFrame,
    col: str = LABEL,
    lags: Sequence[int] = (1, 2, 3),
    by: str = "station_id",
    order: Sequence[str] = ("date", "city"),
) -> DataFrame:
    """``<col>_lag<k>`` = value of the k-th previous row of the same station.

    Lags count rows, not days, so gaps between dates are bridged. Rows lacking
    any lag are dropped.
    """
    ordered = Window.partitionBy(by).orderBy(*order)
    names = [f"{col}_lag{k}" for k in lags]
    lagged = df.withColumns({n: F.lag(col, k).over(ordered) for n, k in zip(names, lags)})
    return lagged.na.drop(subset=names)


def last_n_dates(df: DataFrame, n: int = 14, by: str = "station_id") -> DataFrame:
    """Each station's last ``n`` distinct dates, ranked from 1 (latest)."""
    dates = df.select(by, "date").distinct()
    ranked = Window.partitionBy(by).orderBy(F.col("date").desc())
    return (
        dates.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= n)
        .select(by, F.col("rank").cast("int").alias("rank"), "date")
    )
