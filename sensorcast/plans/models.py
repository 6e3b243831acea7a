"""Per-station models: fitting, storing, scoring, forecasting and comparing forests.

Every station gets its own regression forest (400 trees, seed 42, bootstrap
samples, every feature at every split, unlimited depth), fitted on the first
80% of its rows by date. All stations train in one grouped job; the trees are
written as a table (one row per station and tree) with a model index (one row
per station and variant) beside it, and later jobs read them back. Writing
the trees also cuts the lineage of the fit.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.operators.forest import fit_grouped, score_grouped
from sensorcast.operators.latest import latest_per_key
from sensorcast.operators.series import chronological_split, last_n_dates
from sensorcast.plans.training import (
    COMPLETE_FRAME_SQL,
    LAG_FEATURES_SQL,
    MIN_COMPARE_ROWS,
    MIN_LAG_ROWS,
    MIN_TRAIN_ROWS,
    complete_frame,
    numeric_features,
    lag_frame,
)
from sensorcast.functions.scalars import train_cutoff
from sensorcast.schemas import FEATURES, LABEL, LAG_COLUMNS, ROW_KEY
from sensorcast.session import children, new_run, read_table, source_folder, stored_columns
from sensorcast.sources.stores import (
    CURRENT_FEATURE_ROWS_SQL,
    CURRENT_LABEL_ROWS_SQL,
    current_feature_rows,
    current_label_rows,
)

BASELINE = "rf"
LAGGED = "rf_lag123"
TREES = 400
SEED = 42
DEFAULT_AS_OF = dt.date(2026, 4, 15)
BACK_DAYS = 14
AHEAD_DAYS = 7


class ModelStore:
    """Registry of the forests of one source: per variant and fit a tree table and a model index, as parquet.

    Each fit has a folder of its own, so a new one never touches the files of an
    earlier one. Its name tells when the newest rows it was learnt from were
    written, and a digest of their state: a job finds the fit made from exactly
    the data it sees, or the last one made from older data. The index is written
    last: a fit without it is not complete.
    """

    def __init__(self, spark: SparkSession, root: str, until: int = 0, digest: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = f"{until:020d}-{digest}"

    def _newest(self, variant: str, wanted: Callable[[str], bool]) -> str | None:
        folder = f"{self.root}/{variant}"
        fits = (f"{folder}/{name}" for name in reversed(children(self.spark, folder)) if wanted(name))
        return next((fit for fit in fits if "_SUCCESS" in children(self.spark, f"{fit}/index")), None)

    def newest(self, variant: str) -> str | None:
        """Folder of the latest complete fit of ``variant`` on this store's data."""
        return self._newest(variant, lambda name: name.startswith(f"{self.state}-"))

    def exists(self, variant: str) -> bool:
        """Whether a complete fit of ``variant`` on this store's data is stored."""
        return self.newest(variant) is not None

    def save(
        self, variant: str, trees: DataFrame, index: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Store the trees, then the index that ``index`` makes of the stored trees; returns both as ``load`` does."""
        fit = new_run(f"{self.root}/{variant}").replace(f"/{variant}/", f"/{variant}/{self.state}-")
        trees.write.parquet(f"{fit}/trees")
        index(self.spark.read.parquet(f"{fit}/trees")).write.parquet(f"{fit}/index")
        return self._read(fit)

    def load(self, variant: str) -> tuple[DataFrame, DataFrame]:
        """The model index (an absent feature list reads as empty) and the tree table of the latest fit."""
        fit = self.newest(variant)
        if fit is None:
            raise ValueError(f"no {variant} models are stored under {self.root}")
        return self._read(fit)

    def load_before(self, variant: str, when: dt.datetime) -> tuple[DataFrame, DataFrame] | None:
        """As ``load``, for the latest fit on data written before ``when``, whatever has landed since; None without one."""
        clock = int(when.timestamp() * 1_000_000)
        fit = self._newest(variant, lambda name: int(name[:20]) < clock)
        return fit and self._read(fit)

    def _read(self, fit: str) -> tuple[DataFrame, DataFrame]:
        index = self.spark.read.parquet(f"{fit}/index").withColumn(
            "features", F.coalesce(F.col("features"), F.array().cast("array<string>"))
        )
        return index, self.spark.read.parquet(f"{fit}/trees")


def model_store(
    spark: SparkSession, source: str, stations: Sequence[str] | None = None, tables: Sequence[DataFrame] | None = None
) -> ModelStore:
    """The models of ``source`` (of a station whitelist, when given), seen from the present state of ``tables``.

    These are the stored rows that a fit learns from, by default the landed stores.
    """
    if tables is None:
        tables = [read_table(spark, source, name) for name in ("weather_daily_store", "pm25_daily_store")]
    state = [F.max("batch_id"), F.unix_micros(F.max("written_at")), F.count(F.lit(1))]
    states = [list(table.agg(*state).first()) for table in tables]
    digest = hashlib.sha256(json.dumps(states).encode()).hexdigest()[:16]
    of = hashlib.sha256(json.dumps(sorted(stations)).encode()).hexdigest()[:16] if stations else "all"
    return ModelStore(spark, f"{source_folder(spark, source, 'models')}/{of}", max(s[1] or 0 for s in states), digest)


def labelled_stations(spark: SparkSession, source: str) -> int:
    """How many stations have landed labels; this tells the size of a fit without computing its rows."""
    return read_table(spark, source, "pm25_daily_store").select("station_id").distinct().count()


def eligible(rows: DataFrame, minimum: int) -> DataFrame:
    counted = rows.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
    return counted.where(F.col("_k") >= minimum).drop("_k")


def with_features(trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """Trees carrying their model's ordered feature list, so scoring needs no join to the index."""
    return trees.withColumn("features", F.array(*[F.lit(f) for f in features]))


def model_index(trees: DataFrame, variant: str, features: Sequence[str], uses_lag: bool) -> DataFrame:
    per_station = trees.groupBy("station_id").agg(F.max("train_rows").alias("train_rows"))
    return per_station.select(
        "station_id",
        F.lit(variant).alias("variant"),
        F.array(*[F.lit(f) for f in features]).alias("features"),
        F.lit(uses_lag).alias("uses_lag"),
        F.col("train_rows").cast("long"),
    )


def fit_baseline(
    spark: SparkSession,
    source: str,
    stations: Sequence[str] | None = None,
    frame: DataFrame | None = None,
    store: ModelStore | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit and store the baseline forest of every station with at least 10 training rows."""
    if frame is None:
        frame = chronological_split(complete_frame(spark, source, stations))
    features = numeric_features(frame)
    train = eligible(frame.where(F.col("is_train")), MIN_TRAIN_ROWS)
    trees = with_features(fit_grouped(train, features, LABEL, TREES, SEED, stations=labelled_stations(spark, source)), features)
    store = store or model_store(spark, source, stations)
    return store.save(BASELINE, trees, lambda saved: model_index(saved, BASELINE, features, False))


def baseline_models(
    spark: SparkSession, source: str, stations: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Stored baseline forests of ``source``, fitted first if none are stored yet."""
    store = model_store(spark, source, stations)
    if store.exists(BASELINE):
        return store.load(BASELINE)
    return fit_baseline(spark, source, stations)


def lag_training_frame(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Complete rows with three previous-row labels and a fresh 80/20 split (m rows per station)."""
    return lag_frame(complete_frame(spark, source, stations))


def lag_features_for(spark: SparkSession, source: str, saved: Sequence[str]) -> list[str]:
    """Saved baseline features still present in the stored feature table, then the lags."""
    stored = stored_columns(spark, source, "weather_daily_store")
    return [f for f in saved if f in stored] + LAG_COLUMNS


def fit_lagged(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit and store the lag forest of every station with a baseline model and at least 12 lag rows."""
    base_index, _ = baseline_models(spark, source, stations)
    lagged = lag_training_frame(spark, source, stations).join(
        base_index.select("station_id"), "station_id", "left_semi"
    )
    train = eligible(lagged, MIN_LAG_ROWS).where(F.col("is_train"))
    saved = base_index.select(F.explode("features").alias("f")).distinct().collect()
    baseline_features = [f for f in FEATURES if f in {r.f for r in saved}]
    features = lag_features_for(spark, source, baseline_features)
    trees = with_features(fit_grouped(train, features, LABEL, TREES, SEED, stations=labelled_stations(spark, source)), features)
    store = model_store(spark, source, stations)
    return store.save(LAGGED, trees, lambda saved: model_index(saved, LAGGED, features, True))


def lag_models(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Stored lag forests of ``source``, fitted first if none are stored yet."""
    store = model_store(spark, source, stations)
    if store.exists(LAGGED):
        return store.load(LAGGED)
    return fit_lagged(spark, source, stations)


def _abs_error(scored: DataFrame) -> F.Column:
    return F.abs(F.col(LABEL) - F.col("pm2_5_pred"))


def score_frame(rows: DataFrame, models: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Row key, label and split flag (those that ``rows`` has) with ``pm2_5_pred`` from the station's forest.

    They travel through the scoring step, so ``rows`` is computed once and not joined back.
    """
    index, trees = models
    return score_grouped(rows, trees, index, [c for c in (*ROW_KEY, LABEL, "is_train") if c in rows.columns])


def _split_frame(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    return chronological_split(complete_frame(spark, source, stations))


def holdout_summary(frame: DataFrame, models: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Per modelled station: rows n and MAE on its test rows (null if none)."""
    index, _ = models
    n = frame.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    test = frame.where(~F.col("is_train")).join(index.select("station_id"), "station_id", "left_semi")
    scored = score_frame(test, models)
    mae = scored.groupBy("station_id").agg(F.avg(_abs_error(scored)).alias("mae"))
    return index.select("station_id", "features", "train_rows").join(n, "station_id", "left").join(
        mae, "station_id", "left"
    )


def train_station_forests(spark: SparkSession, source: str, stations: Sequence[str] | None = None) -> DataFrame:
    """Fit one forest per station on its first 80% of rows and report the holdout error."""
    frame = _split_frame(spark, source, stations)
    models = fit_baseline(spark, source, stations, frame)
    # The stored index is small; the joined frame is checked only when no station trained.
    if models[0].isEmpty() and frame.isEmpty():
        raise ValueError("no joined label and feature rows: nothing to train")
    out = holdout_summary(frame, models)
    return out.select(
        "station_id", F.col("rows").cast("long"), F.size("features").cast("int").alias("feats"), "mae"
    )


def fit_station_forests(spark: SparkSession, source: str) -> DataFrame:
    """The model index of a fresh baseline fit: one row per station with a model."""
    index, _ = fit_baseline(spark, source)
    return index.select("station_id", "variant", "features", "uses_lag", "train_rows")


def fit_forests_grouped(spark: SparkSession, source: str) -> DataFrame:
    """All baseline forests fitted in one distributed job, with tree counts and holdout error."""
    frame = _split_frame(spark, source)
    models = fit_baseline(spark, source, None, frame)
    trees = models[1].groupBy("station_id").agg(F.count(F.lit(1)).cast("int").alias("trees"))
    out = holdout_summary(frame, models).join(trees, "station_id", "inner")
    return out.select("station_id", "trees", "train_rows", "features", F.col("mae").alias("holdout_mae"))


def training_status(spark: SparkSession, source: str) -> DataFrame:
    """Per catalogued station: whether it gets a baseline model, else why not."""
    stations = read_table(spark, source, "stations").select("station_id")
    n = complete_frame(spark, source).groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    joined = stations.join(n, "station_id", "left")
    has = F.coalesce(train_cutoff(F.col("n")) >= MIN_TRAIN_ROWS, F.lit(False))
    reason = F.when(has, F.lit(None).cast("string")).when(F.col("n").isNull(), "no_rows").otherwise("too_few_rows")
    return joined.select("station_id", has.alias("has_model"), reason.alias("reason"))


def stations_with_model(spark: SparkSession, source: str) -> DataFrame:
    """Per catalogued station, whether it has a baseline model and, if not, why."""
    return training_status(spark, source)


def current_window(features: DataFrame, as_of: dt.date, back: int = BACK_DAYS, ahead: int = AHEAD_DAYS) -> DataFrame:
    """Current feature rows from as_of - back to as_of + ahead + 2, one per station and date."""
    lo = F.date_sub(F.lit(as_of), back)
    hi = F.date_add(F.lit(as_of), ahead + 2)
    rows = features.where(F.col("date").between(lo, hi))
    once = latest_per_key(rows, ["station_id", "date"], ["written_at", "batch_id"], ["city", *FEATURES])
    return once.select(
        "city",
        "station_id",
        "date",
        F.datediff(F.col("date"), F.lit(as_of)).cast("int").alias("days_from_as_of"),
        *FEATURES,
    )


def scoring_window(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, back: int = BACK_DAYS, ahead: int = AHEAD_DAYS
) -> DataFrame:
    """Current feature rows of the hindcast-plus-forecast window around as_of."""
    features = current_feature_rows(spark, source)
    return current_window(features, as_of, back, ahead)


def truth_rows(labels: DataFrame, as_of: dt.date, back: int = BACK_DAYS) -> DataFrame:
    """Current labels from as_of - back to as_of - 1; the reference day stays hidden."""
    rows = labels.where(F.col("date").between(F.date_sub(F.lit(as_of), back), F.date_sub(F.lit(as_of), 1)))
    return rows.select("city", "station_id", "date", F.col(LABEL).alias("pm2_5_true"))


def truth_window(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, back: int = BACK_DAYS) -> DataFrame:
    """Observed daily PM2.5 of the hindcast days before as_of."""
    labels = current_label_rows(spark, source)
    return truth_rows(labels, as_of, back)


def forecast(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Hindcast and forecast rows for every station with a model, with observed truth attached."""
    models = baseline_models(spark, source)
    return predict_window(models, scoring_window(spark, source, as_of), truth_window(spark, source, as_of))


def predict_window(models: tuple[DataFrame, DataFrame], window: DataFrame, truth: DataFrame) -> DataFrame:
    """The rows of ``window`` that have a model, predicted, with the truth that is known."""
    scored = score_frame(window.join(models[0].select("station_id"), "station_id", "left_semi"), models)
    joined = scored.join(truth, ["city", "station_id", "date"], "left")
    return joined.select("date", "pm2_5_pred", "pm2_5_true", "city", "station_id")


def write_predictions(predictions: DataFrame, folder: str) -> DataFrame:
    """Write one date-ordered CSV per station to a new folder below ``folder`` and read the rows back from there.

    The columns are date,pm2_5_pred,pm2_5_true,city,station_id; null truth is empty.
    Earlier runs keep their folders, so what was read from them stays readable.
    """
    path = new_run(folder)
    out = predictions.withColumn("station", F.col("station_id"))
    (
        out.repartition("station")
        .sortWithinPartitions("station", "date")
        .select("date", "pm2_5_pred", "pm2_5_true", "city", "station_id", "station")
        .write.partitionBy("station")
        .option("header", True)
        .csv(path)
    )
    columns = "date date, pm2_5_pred double, pm2_5_true double, city string, station_id string, station string"
    return predictions.sparkSession.read.option("header", True).schema(columns).csv(path).drop("station")


def forecast_report(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per modelled station: empty window, saved features missing from the table, short forecast."""
    index, _ = baseline_models(spark, source)
    window = scoring_window(spark, source, as_of)
    counts = window.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("window_rows"), F.count_if(F.col("date") >= F.lit(as_of)).alias("forecast_days")
    )
    stored = stored_columns(spark, source, "weather_daily_store")
    missing = F.filter("features", lambda f: ~F.array_contains(F.array(*[F.lit(c) for c in stored]), f))
    return index.select("station_id", missing.alias("missing_features")).join(counts, "station_id", "left").select(
        "station_id",
        F.coalesce("window_rows", F.lit(0)).alias("window_rows"),
        (F.coalesce("window_rows", F.lit(0)) == 0).alias("empty_window"),
        "missing_features",
        (F.coalesce("forecast_days", F.lit(0)) < AHEAD_DAYS).alias("short_forecast"),
    )


def forecast_stations(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score the window of every station with its own model, write per-station CSVs, return the rows."""
    predictions = forecast(spark, source, as_of)
    return write_predictions(predictions, f"{source_folder(spark, source, 'predictions')}/{as_of.isoformat()}")


def score_stations(spark: SparkSession, source: str, variant: str = BASELINE) -> DataFrame:
    """Predict every current stored feature row with its station's model, in saved feature order.

    Stations whose saved features are missing from the table are left out
    (they are reported by :func:`reconcile_features`).
    """
    models = baseline_models(spark, source) if variant == BASELINE else lag_models(spark, source)
    index, _ = models
    usable = reconciled(spark, source).where((F.col("variant") == variant) & (F.col("status") == "ok"))
    rows = current_feature_rows(spark, source).join(
        usable.select("station_id"), "station_id", "left_semi"
    )
    scored = score_frame(rows, models)
    return scored.select("city", "station_id", "date", F.lit(variant).alias("variant"), "pm2_5_pred")


def reconcile(index: DataFrame, stored_columns: Sequence[str]) -> DataFrame:
    """Saved features still available (in saved order) and missing ones, per model."""
    plain = F.array(*[F.lit(c) for c in stored_columns])
    with_lags = F.array(*[F.lit(c) for c in list(stored_columns) + LAG_COLUMNS])
    available = F.when(F.col("uses_lag"), with_lags).otherwise(plain)
    present = F.filter("features", lambda f: F.array_contains(available, f))
    missing = F.filter("features", lambda f: ~F.array_contains(available, f))
    out = index.select("station_id", "variant", present.alias("present"), missing.alias("missing"))
    status = (
        F.when(F.size("present") == 0, "none").when(F.size("missing") == 0, "ok").otherwise("partial")
    )
    return out.withColumn("status", status)


def reconciled(spark: SparkSession, source: str) -> DataFrame:
    """Feature reconciliation of every stored model (baseline, and lag models when stored)."""
    stored = stored_columns(spark, source, "weather_daily_store")
    base, _ = baseline_models(spark, source)
    frames = [reconcile(base, stored)]
    store = model_store(spark, source)
    if store.exists(LAGGED):
        frames.append(reconcile(store.load(LAGGED)[0], stored))
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def reconcile_features(spark: SparkSession, source: str) -> DataFrame:
    """Per station and variant (rf and rf_lag123): present and missing saved features."""
    lag_models(spark, source)
    return reconciled(spark, source)


def _mae(scored: DataFrame, where: F.Column, name: str) -> F.Column:
    return F.avg(F.when(where, _abs_error(scored))).alias(name)


def fit_lag_forests(spark: SparkSession, source: str) -> DataFrame:
    """Fit the lag forests and report per station features, split sizes and holdout error."""
    models = fit_lagged(spark, source)
    index, _ = models
    lagged = lag_training_frame(spark, source).join(index.select("station_id"), "station_id", "left_semi")
    counts = lagged.groupBy("station_id").agg(
        F.count_if(F.col("is_train")).alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows")
    )
    scored = score_frame(lagged.where(~F.col("is_train")), models)
    mae = scored.groupBy("station_id").agg(F.avg(_abs_error(scored)).alias("holdout_mae"))
    out = index.drop("train_rows").join(counts, "station_id", "inner").join(mae, "station_id", "left")
    return out.select(
        "station_id",
        "variant",
        "uses_lag",
        F.size("features").cast("int").alias("feats"),
        F.col("train_rows").cast("long"),
        F.col("test_rows").cast("long"),
        "holdout_mae",
    )


def _recent(frame: DataFrame, n: int = 14) -> DataFrame:
    return frame.join(last_n_dates(frame, n).select("station_id", "date"), ["station_id", "date"], "left_semi")


def backtest(frame: DataFrame, models: tuple[DataFrame, DataFrame], n_dates: int = 14) -> DataFrame:
    """Stored models scored without refitting: MAE on the last 20% of rows and on the last n dates."""
    index, _ = models
    rows = frame.join(index.select("station_id"), "station_id", "left_semi")
    scored = score_frame(rows, models)
    recent = _recent(rows, n_dates).select("station_id", "date", "city").withColumn("_recent", F.lit(True))
    marked = scored.join(recent, ["station_id", "date", "city"], "left").withColumn(
        "_recent", F.coalesce("_recent", F.lit(False))
    )
    return marked.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_train")).alias("test_rows"),
        _mae(marked, ~F.col("is_train"), "mae80"),
        F.count_if(F.col("_recent")).alias("rows14"),
        _mae(marked, F.col("_recent"), "mae14"),
    )


def backtest_station_models(spark: SparkSession, source: str) -> DataFrame:
    """Stored baseline models scored on each station's last 20% of rows and last 14 dates."""
    out = backtest(_split_frame(spark, source), baseline_models(spark, source))
    return out.select(
        "station_id",
        F.col("rows").cast("long"),
        F.col("test_rows").cast("long"),
        "mae80",
        F.col("rows14").cast("long"),
        "mae14",
    )


REPORT_HEADERS = {
    "delta80": "delta80(MAE_lag-base)",
    "delta14": "delta14(MAE_lag-base)",
}


def lag_report(spark: SparkSession, source: str) -> DataFrame:
    """Baseline against lag model per comparable station: holdout and last-14-dates errors."""
    frame = _split_frame(spark, source)
    base = baseline_models(spark, source)
    comparable = eligible(frame.where(F.col("is_train")), MIN_COMPARE_ROWS).select("station_id").distinct()
    frame = frame.join(comparable, "station_id", "left_semi").join(base[0].select("station_id"), "station_id", "left_semi")
    b = backtest(frame, base).select(
        "station_id",
        F.col("rows").alias("rows_all"),
        F.col("mae80").alias("MAE80_baseline"),
        "rows14",
        F.col("mae14").alias("MAE14_baseline"),
    )
    lagm = lag_models(spark, source)
    lagged = lag_training_frame(spark, source).join(lagm[0].select("station_id"), "station_id", "left_semi")
    recent = _recent(frame).select("station_id", "date", "city").withColumn("_recent", F.lit(True))
    scored = score_frame(lagged, lagm).join(recent, ["station_id", "date", "city"], "left")
    lag_figures = scored.groupBy("station_id").agg(
        _mae(scored, ~F.col("is_train"), "MAE80_lag123"),
        _mae(scored, F.coalesce(F.col("_recent"), F.lit(False)), "MAE14_lag123"),
    )
    feats = base[0].select("station_id", F.size("features").cast("int").alias("feats_baseline"))
    lag_feats = lagm[0].select("station_id", F.size("features").cast("int").alias("feats_lag123"))
    out = (
        b.join(feats, "station_id", "inner")
        .join(lag_feats, "station_id", "left")
        .join(lag_figures, "station_id", "left")
    )
    return out.select(
        "station_id",
        F.col("rows_all").cast("long"),
        "feats_baseline",
        "MAE80_baseline",
        F.coalesce("feats_lag123", F.lit(0)).cast("int").alias("feats_lag123"),
        "MAE80_lag123",
        (F.col("MAE80_lag123") - F.col("MAE80_baseline")).alias("delta80"),
        F.col("rows14").cast("long"),
        "MAE14_baseline",
        "MAE14_lag123",
        (F.col("MAE14_lag123") - F.col("MAE14_baseline")).alias("delta14"),
    )


def write_report(report: DataFrame, path: str) -> bool:
    """The comparison report as a CSV dataset with the published headers, only when it has rows.

    Rows are range-sorted by station across the part files rather than gathered
    into one task, so the write scales with the number of stations.
    """
    if report.isEmpty():
        return False
    renamed = report.withColumnsRenamed(REPORT_HEADERS)
    renamed.orderBy("station_id").write.option("header", True).csv(path)
    return True


def lag_report_skips(spark: SparkSession, source: str) -> DataFrame:
    """Stations the comparison skips, and why: no baseline model, or fewer than 12 training rows."""
    frame = _split_frame(spark, source)
    base, _ = baseline_models(spark, source)
    counts = frame.groupBy("station_id").agg(F.count_if(F.col("is_train")).alias("train_rows"))
    joined = counts.join(base.select("station_id", F.lit(True).alias("_model")), "station_id", "left")
    reason = F.when(F.col("_model").isNull(), "no_model").when(F.col("train_rows") < MIN_COMPARE_ROWS, "too_few_rows")
    return joined.select("station_id", F.col("train_rows").cast("long"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def lag_vs_baseline_report(spark: SparkSession, source: str) -> DataFrame:
    """Compare baseline and lag forests per station and write the report CSV when it has rows.

    The report is computed once, into a parquet table; the CSV and the
    returned rows are read from that table. Each run has a folder of its own.
    """
    folder = new_run(f"{source_folder(spark, source, 'reports')}/lag_report")
    lag_report(spark, source).write.parquet(f"{folder}/lag_report_table")
    report = spark.read.parquet(f"{folder}/lag_report_table")
    write_report(report, f"{folder}/lag_report")
    return report


def lag_gain_same_days(spark: SparkSession, source: str) -> DataFrame:
    """Baseline and lag models on the same days: the lag model's test dates."""
    base = baseline_models(spark, source)
    lagm = lag_models(spark, source)
    lagged = lag_training_frame(spark, source).join(lagm[0].select("station_id"), "station_id", "left_semi")
    lagged = lagged.join(base[0].select("station_id"), "station_id", "left_semi")
    days = lagged.where(~F.col("is_train")).select("station_id", "city", "date")
    lag_scored = score_frame(lagged.join(days, ["station_id", "city", "date"], "left_semi"), lagm)
    frame = _split_frame(spark, source).join(days, ["station_id", "city", "date"], "left_semi")
    base_scored = score_frame(frame, base)
    lag_mae = lag_scored.groupBy("station_id").agg(
        F.count_distinct("date").alias("days"), F.avg(_abs_error(lag_scored)).alias("mae_lag")
    )
    base_mae = base_scored.groupBy("station_id").agg(F.avg(_abs_error(base_scored)).alias("mae_baseline"))
    out = lag_mae.join(base_mae, "station_id", "inner")
    return out.select(
        "station_id",
        F.col("days").cast("long"),
        "mae_baseline",
        "mae_lag",
        (F.col("mae_baseline") - F.col("mae_lag")).alias("gain"),
    )


def empty_station_report(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stations that would stop a run: no joined training rows, or an empty scoring window."""
    stations = read_table(spark, source, "stations").select("station_id")
    joined = complete_frame(spark, source).groupBy("station_id").agg(F.count(F.lit(1)).alias("joined_rows"))
    window = scoring_window(spark, source, as_of).groupBy("station_id").agg(F.count(F.lit(1)).alias("window_rows"))
    out = stations.join(joined, "station_id", "left").join(window, "station_id", "left")
    j = F.coalesce("joined_rows", F.lit(0)).cast("long")
    w = F.coalesce("window_rows", F.lit(0)).cast("long")
    status = F.when(j == 0, "no_joined_rows").when(w == 0, "empty_window").otherwise("ok")
    return out.select("station_id", j.alias("joined_rows"), w.alias("window_rows"), status.alias("status"))


# Reference SQL (DuckDB) for the parts of the model jobs that do not depend on a fit,
# at the default reference day.
_AS_OF_SQL = "DATE '2026-04-15'"
_FEATURE_COLUMNS_SQL = ", ".join(FEATURES)
_FEATURE_NAMES_SQL = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"
_LAG_NAMES_SQL = "[" + ", ".join(f"'{f}'" for f in FEATURES + LAG_COLUMNS) + "]"

SCORING_WINDOW_SQL = f"""
SELECT city, station_id, date, CAST(datediff('day', {_AS_OF_SQL}, date) AS INTEGER) AS days_from_as_of,
    {_FEATURE_COLUMNS_SQL}
FROM ({CURRENT_FEATURE_ROWS_SQL})
WHERE date BETWEEN {_AS_OF_SQL} - 14 AND {_AS_OF_SQL} + 9
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY written_at DESC, batch_id DESC) = 1
"""

TRUTH_WINDOW_SQL = f"""
SELECT city, station_id, date, pm2_5 AS pm2_5_true FROM ({CURRENT_LABEL_ROWS_SQL})
WHERE date BETWEEN {_AS_OF_SQL} - 14 AND {_AS_OF_SQL} - 1
"""

_COUNTS_SQL = f"SELECT station_id, count(*) AS n FROM ({COMPLETE_FRAME_SQL}) GROUP BY station_id"

STATIONS_WITH_MODEL_SQL = f"""
WITH n AS ({_COUNTS_SQL})
SELECT s.station_id, coalesce((4 * n.n) // 5 >= 10, false) AS has_model,
    CASE WHEN (4 * n.n) // 5 >= 10 THEN NULL WHEN n.n IS NULL THEN 'no_rows' ELSE 'too_few_rows' END AS reason
FROM stations s LEFT JOIN n USING (station_id)
"""

FIT_STATION_FORESTS_SQL = f"""
WITH n AS ({_COUNTS_SQL})
SELECT station_id, 'rf' AS variant, {_FEATURE_NAMES_SQL} AS features, false AS uses_lag, (4 * n) // 5 AS train_rows
FROM n WHERE (4 * n) // 5 >= 10
"""

RECONCILE_FEATURES_SQL = f"""
WITH n AS ({_COUNTS_SQL}),
m AS (SELECT station_id, count(*) AS m FROM ({LAG_FEATURES_SQL}) GROUP BY station_id),
base AS (SELECT station_id FROM n WHERE (4 * n) // 5 >= 10)
SELECT station_id, 'rf' AS variant, {_FEATURE_NAMES_SQL} AS present, CAST([] AS VARCHAR[]) AS missing, 'ok' AS status
FROM base
UNION ALL
SELECT station_id, 'rf_lag123', {_LAG_NAMES_SQL}, CAST([] AS VARCHAR[]), 'ok'
FROM base JOIN m USING (station_id) WHERE m.m >= 12
"""

EMPTY_STATION_REPORT_SQL = f"""
WITH j AS ({_COUNTS_SQL}),
w AS (SELECT station_id, count(*) AS n FROM ({SCORING_WINDOW_SQL}) GROUP BY station_id)
SELECT s.station_id, coalesce(j.n, 0) AS joined_rows, coalesce(w.n, 0) AS window_rows,
    CASE WHEN coalesce(j.n, 0) = 0 THEN 'no_joined_rows' WHEN coalesce(w.n, 0) = 0 THEN 'empty_window' ELSE 'ok' END
        AS status
FROM stations s LEFT JOIN j USING (station_id) LEFT JOIN w USING (station_id)
"""
