"""A named, versioned feature view: label columns joined to all feature columns.

The view is recorded as a small spec (name, version, label columns, join keys)
in the working folder and registered as a temporary view, so SQL users and
the training job read the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators.series import chronological_split
from sensorcast.plans.ingest import feature_store_v2, label_store_v2
from sensorcast.plans.training import COMPLETE_FRAME_SQL, station_whitelist
from sensorcast.schemas import FEATURES, LABEL, ROW_KEY
from sensorcast.session import recorded, source_folder
from sensorcast.sources.stores import BATCH_ORDER, current_feature_rows, current_label_rows

VIEW_NAME = "air_quality_fv_multi"
VIEW_VERSION = 1


def view_query(labels: DataFrame, features: DataFrame, label_columns: Sequence[str] = (LABEL,)) -> DataFrame:
    """Chosen label columns of the labels joined on the row key to every feature column."""
    right = features.drop(*BATCH_ORDER)
    return labels.select(*ROW_KEY, *label_columns).join(right, ROW_KEY, "inner")


def feature_view(
    spark: SparkSession,
    source: str,
    name: str = VIEW_NAME,
    version: int = VIEW_VERSION,
    label_columns: Sequence[str] = (LABEL,),
    appended: bool = False,
) -> str:
    """Get or create the named view; returns the registered view name.

    A view that exists keeps the label columns it was made with. With ``appended``
    it serves the version-2 tables with every batch that jobs have added to them,
    else the landed stores alone.
    """
    if appended:
        labels, features = label_store_v2(spark, source).current([LABEL]), feature_store_v2(spark, source).current(FEATURES)
    else:
        labels, features = current_label_rows(spark, source), current_feature_rows(spark, source)
    registered = f"{name}_v{version}"
    spec = {"name": name, "version": version, "labels": list(label_columns), "keys": ROW_KEY}
    kept = recorded(spark, f"{source_folder(spark, source, 'views')}/{registered}", spec)
    view_query(labels, features, kept["labels"]).createOrReplaceTempView(registered)
    return registered


def training_data(spark: SparkSession, view: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Rows of the view without any null, for the whitelisted stations (empty keeps all)."""
    return station_whitelist(spark.table(view).na.drop(), stations)


def feature_view_rows(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Complete rows served by the named feature view, for the whitelisted stations."""
    return training_data(spark, feature_view(spark, source), stations)


def train_via_feature_view(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Per-station training as in the table path, reached through the named view."""
    from sensorcast.plans.models import fit_baseline, holdout_summary

    frame = chronological_split(feature_view_rows(spark, source, stations))
    models = fit_baseline(spark, source, stations, frame)
    if models[0].isEmpty() and frame.isEmpty():
        raise ValueError("the feature view has no complete rows: nothing to train")
    out = holdout_summary(frame, models)
    return out.select(
        "station_id", F.col("rows").cast("long"), F.size("features").cast("int").alias("feats"), "mae"
    )


# Reference SQL (DuckDB): the view's complete rows are those of the joined training frame.
FEATURE_VIEW_ROWS_SQL = COMPLETE_FRAME_SQL
