"""Append-only daily tables: resolving their current contents and appending batches.

A stored table is a set of batches. Each batch writes rows keyed by
(city, station_id, date) together with its ``batch_id`` and ``written_at``;
batches overlap in dates, and the row of the newest batch is the current one.
Parquet has no MERGE, so an upsert appends a batch to its own folder and the
resolution happens on read; nothing that is being read is ever rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.functions.scalars import nan_to_null
from sensorcast.operators.latest import latest_per_key
from sensorcast.schemas import FEATURES, LABEL, ROW_KEY, TABLE_SCHEMAS
from sensorcast.session import children, data_files, drop_draft, latest_run, move, new_run, recorded, source_folder

BATCH_ORDER = ["written_at", "batch_id"]


def _clean_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})


def current_rows(
    stored: DataFrame,
    keys: Sequence[str] = ROW_KEY,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Current contents of a stored table: per key the row of the newest batch.

    Newest means the latest ``written_at``, ties going to the highest
    ``batch_id``; exact duplicates count once. NaN values become null, and a
    null in the newest row stays null rather than falling back to older batches.
    """
    if values is None:
        values = [c for c in stored.columns if c not in keys and c not in BATCH_ORDER]
    doubles = [f.name for f in stored.schema.fields if f.name in values and isinstance(f.dataType, T.DoubleType)]
    return latest_per_key(_clean_doubles(stored, doubles), keys, BATCH_ORDER, values)


def current_features(stored: DataFrame) -> DataFrame:
    """Current feature rows: city, station_id, date, the 16 features, batch_id, written_at."""
    return current_rows(stored, ROW_KEY, FEATURES).select(*ROW_KEY, *FEATURES, "batch_id", "written_at")


def current_labels(stored: DataFrame) -> DataFrame:
    """Current label rows: city, station_id, date, pm2_5, batch_id, written_at."""
    return current_rows(stored, ROW_KEY, [LABEL]).select(*ROW_KEY, LABEL, "batch_id", "written_at")


def current_feature_rows(spark: SparkSession, source: str) -> DataFrame:
    """Current contents of the landed feature store."""
    return current_features(landed_store(spark, source, "weather_daily_store").stored())


def current_label_rows(spark: SparkSession, source: str) -> DataFrame:
    """Current contents of the landed label store."""
    return current_labels(landed_store(spark, source, "pm25_daily_store").stored())


def union_batches(frames: Sequence[DataFrame]) -> DataFrame | None:
    """All rows of the frames by column name; None without frames."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames) if frames else None


@dataclass
class FeatureTable:
    """A named, versioned daily table: landed files, another table below it, and batches appended by jobs.

    ``base`` lists parquet paths that already hold batches (with their own
    ``batch_id`` and ``written_at``); ``under`` is a table whose rows this one
    continues. Appended batches live under ``root``, one folder per batch id,
    which is moved into place when complete and never written again.

    ``compact`` stores the current rows once more, by month. Reads then start from
    this snapshot and resolve only what was written after it.
    """

    spark: SparkSession
    root: str
    name: str
    version: int
    primary_key: list[str]
    event_time: str = "date"
    schema: T.StructType | None = None
    base: list[str] = field(default_factory=list)
    order: list[str] = field(default_factory=lambda: list(BATCH_ORDER))
    under: FeatureTable | None = None

    @property
    def location(self) -> str:
        """Folder of this table version."""
        return f"{self.root.rstrip('/')}/{self.name}_v{self.version}"

    @property
    def row_key(self) -> list[str]:
        """Primary key plus event time: the key rows are resolved on."""
        return list(self.primary_key) + ([self.event_time] if self.event_time not in self.primary_key else [])

    def ensure(self) -> FeatureTable:
        """Record the table's keys and schema, or take over those it was first made with."""
        spec = {
            "name": self.name,
            "version": self.version,
            "primary_key": self.primary_key,
            "event_time": self.event_time,
            "schema": self.schema.jsonValue() if self.schema is not None else None,
        }
        kept = recorded(self.spark, f"{self.location}/spec", spec)
        self.primary_key, self.event_time = kept["primary_key"], kept["event_time"]
        if kept["schema"]:
            self.schema = T.StructType.fromJson(kept["schema"])
        return self

    def _batches_path(self) -> str:
        return f"{self.location}/batches"

    def _read(self, root: str, files: Sequence[str] | None = None) -> DataFrame:
        """Rows of everything at ``root``, or of some files there."""
        reader = self.spark.read
        if self.schema is not None and set(BATCH_ORDER) <= set(self.schema.names):
            reader = reader.schema(self.schema)
        if files is None:
            return reader.parquet(root)
        whole = len(files) == 1 and files[0].rstrip("/").endswith(root.rstrip("/"))
        return (reader if whole else reader.option("basePath", root)).parquet(*files)

    def _own(self) -> list[DataFrame]:
        frames = [self._read(path) for path in self.base]
        # A run of empty batches leaves the folder without any batch in it.
        if any(name.startswith("batch_id=") for name in children(self.spark, self._batches_path())):
            frames.append(self._read(self._batches_path()))
        return frames

    def history(self) -> DataFrame | None:
        """Every row that was ever stored, superseded ones and copies too."""
        below = self.under.history() if self.under else None
        return union_batches([*([below] if below is not None else []), *self._own()])

    def stored(self) -> DataFrame | None:
        """Rows that decide the current contents: the newest snapshot and all that was written since."""
        below = self.under.stored() if self.under else None
        snapshot = self._snapshot()
        own = self._own() if snapshot is None else [snapshot.rows, *snapshot.later]
        return union_batches([*([below] if below is not None else []), *own])

    def _files(self) -> dict[str, dict[str, str]]:
        return {root: data_files(self.spark, root) for root in [*self.base, self._batches_path()]}

    def _snapshot(self) -> Snapshot | None:
        """The newest complete snapshot, unless a file that went into it has changed since."""
        folder = latest_run(self.spark, f"{self.location}/snapshots", "files")
        if folder is None:
            return None
        covered = {r.file: r.stamp for r in self.spark.read.parquet(f"{folder}/files").toLocalIterator()}
        files = self._files()
        now = {name: stamp for found in files.values() for name, stamp in found.items()}
        if any(now.get(name) != stamp for name, stamp in covered.items()):
            return None
        later = {root: [name for name in found if name not in covered] for root, found in files.items()}
        rows = self.spark.read.parquet(f"{folder}/rows").drop("month")
        return Snapshot(folder, rows, [self._read(root, names) for root, names in later.items() if names])

    def compact(self) -> DataFrame:
        """Store the current rows by month and let later reads start from them.

        Returns month, stored_rows (before, superseded rows and copies included)
        and current_rows. The files that went in stay where they are. The list of
        them is written last, and only with it does the snapshot count, so a run
        that fails leaves the earlier state in use. With nothing new since the last
        snapshot, that one stays. Rows of the table below belong to its own snapshot.
        """
        last = self._snapshot()
        if last is None or last.later:
            files = [f for found in self._files().values() for f in found.items()]
            month = F.trunc(self.event_time, "month").alias("month")
            history = union_batches(self._own())
            if history is None:
                return self.spark.createDataFrame([], "month date, stored_rows long, current_rows long")
            folder = new_run(f"{self.location}/snapshots")
            rows = self.resolve(history if last is None else union_batches([last.rows, *last.later]))
            # Rebalancing keeps a month in few files, and cuts one that is too large for a task.
            rows.select("*", month).hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/rows")
            before = history.groupBy(month).agg(F.count("*").alias("stored_rows"))
            after = self.spark.read.parquet(f"{folder}/rows").groupBy("month").agg(F.count("*").alias("current_rows"))
            before.join(after, "month").write.parquet(f"{folder}/counts")
            listed = self.spark.createDataFrame(files, "file string, stamp string")
            listed.write.parquet(f"{folder}/files")
        else:
            folder = last.folder
        return self.spark.read.parquet(f"{folder}/counts")

    def append(self, batch: DataFrame, written_at: dt.datetime) -> int | None:
        """Store ``batch`` as a new batch written at ``written_at`` and return its id; None if it has no rows.

        The same rows with the same clock are a replay: it changes nothing and
        returns the id they have. Other rows get an id above every stored one, so
        they win over those of an earlier batch. The batch is computed once, into
        a draft that is compared and then moved into place.
        """
        draft = f"{self.location}/drafts/{uuid.uuid4().hex}"
        clock = F.lit(written_at).cast("timestamp")
        batch.withColumn("written_at", clock).write.parquet(draft)
        rows = self.spark.read.parquet(draft).drop("written_at")
        history = self.history()
        batch_id = None
        if not rows.isEmpty():
            batch_id = 0
            if history is not None:
                same_clock = F.max(F.when(F.col("written_at") == clock, F.col("batch_id")))
                highest, found = history.agg(F.max("batch_id"), same_clock).first()
                if found is not None and self._same_rows(rows, self.batch(found, written_at)):
                    drop_draft(self.spark, draft)
                    return int(found)
                batch_id = 0 if highest is None else int(highest) + 1
            move(self.spark, draft, f"{self._batches_path()}/batch_id={batch_id}")
        else:
            drop_draft(self.spark, draft)
        return batch_id

    def batch(self, batch_id: int | None, written_at: dt.datetime) -> DataFrame:
        """The rows of one batch as they were stored."""
        history = self.history()
        if history is None:
            return self.current()
        return history.where((F.col("batch_id") == F.lit(batch_id)) & (F.col("written_at") == F.lit(written_at).cast("timestamp")))

    def _same_rows(self, batch: DataFrame, earlier: DataFrame) -> bool:
        """Whether both hold the same rows. The last digits of a mean vary with the order of adding, so they don't count."""
        if not set(batch.columns) <= set(earlier.columns):
            return False
        new, old = (df.select(F.struct(*batch.columns).alias(side)) for df, side in ((batch, "new"), (earlier, "old")))
        same_key = reduce(and_, (F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in self.row_key))
        same = F.col("new").isNotNull() & F.col("old").isNotNull()
        for column in batch.schema.fields:
            a, b = F.col(f"new.{column.name}"), F.col(f"old.{column.name}")
            equal = a.eqNullSafe(b)
            if isinstance(column.dataType, T.DoubleType):
                equal |= F.coalesce(F.abs(a - b) < 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
            same &= equal
        return new.join(old, same_key, "full").where(~same).isEmpty()

    def upsert(self, batch: DataFrame, batch_id: int, written_at: dt.datetime) -> bool:
        """Store ``batch`` under an id that the caller chose, such as a stream's epoch; an empty one writes nothing.

        The batch is computed once, by the write itself: partitioning by batch
        id means an empty batch creates no folder. Returns whether the batch
        holds rows. A batch that is already stored stays as it is, so a replay
        is a no-op and never touches files that someone reads.
        """
        if self.has_batch(batch_id):
            return True
        rows = batch.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "written_at": F.lit(written_at).cast("timestamp")}
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self._batches_path())
        )
        return self.has_batch(batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` holds rows."""
        return f"batch_id={batch_id}" in children(self.spark, self._batches_path())

    def current(self, values: Sequence[str] | None = None) -> DataFrame:
        """Current contents: per row key the row of the newest batch."""
        return self._resolved(self.stored(), values)

    def before(self, when: dt.datetime, values: Sequence[str] | None = None) -> DataFrame:
        """Contents as they were before ``when``: only batches written earlier count."""
        history = self.history()
        earlier = None if history is None else history.where(F.col("written_at") < F.lit(when).cast("timestamp"))
        return self._resolved(earlier, values)

    def _resolved(self, rows: DataFrame | None, values: Sequence[str] | None) -> DataFrame:
        if rows is None:
            if self.schema is None:
                raise ValueError(f"{self.name} v{self.version} holds no rows and has no schema")
            return self.spark.createDataFrame([], self.schema)
        return self.resolve(rows, values)

    def resolve(self, stored: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
        """Per row key, the stored row that is newest by this table's order, ties going to the newest batch."""
        keys = self.row_key
        order = [*self.order, *(c for c in BATCH_ORDER if c not in self.order)]
        if values is None:
            values = [c for c in stored.columns if c not in keys and c not in self.order and c not in BATCH_ORDER]
        doubles = [f.name for f in stored.schema.fields if f.name in values and isinstance(f.dataType, T.DoubleType)]
        return latest_per_key(_clean_doubles(stored, doubles), keys, order, values)


@dataclass
class Snapshot:
    """The current rows of a table at some time, and the rows of the files that came later."""

    folder: str
    rows: DataFrame
    later: list[DataFrame]


def feature_table(
    spark: SparkSession,
    source: str,
    name: str,
    version: int,
    primary_key: Sequence[str],
    event_time: str = "date",
    schema: T.StructType | None = None,
    under: FeatureTable | None = None,
    order: Sequence[str] = BATCH_ORDER,
) -> FeatureTable:
    """Get or create the named, versioned table kept for ``source``."""
    root = source_folder(spark, source, "tables")
    table = FeatureTable(spark, root, name, version, list(primary_key), event_time, schema, [], list(order), under)
    return table.ensure()


def landed_store(spark: SparkSession, source: str, name: str) -> FeatureTable:
    """The landed store ``name`` of ``source`` as a table; once compacted, it is read through its snapshot."""
    path = f"{source.rstrip('/')}/{name}.parquet"
    root = source_folder(spark, source, "tables")
    return FeatureTable(spark, root, name, 2, ["city", "station_id"], "date", TABLE_SCHEMAS[name], [path])


def compact_stores(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite the landed label and feature stores as their current rows by month; see ``FeatureTable.compact``.

    One row per store and month: how many rows it held, and how many are current.
    """
    counted = [
        landed_store(spark, source, name).compact().select(F.lit(name).alias("table_name"), "month", "stored_rows", "current_rows")
        for name in ("weather_daily_store", "pm25_daily_store")
    ]
    return counted[0].unionByName(counted[1])


_FEATURE_VALUES = ",\n    ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in FEATURES)

# Reference SQL (DuckDB) for the current contents of each store.
CURRENT_FEATURE_ROWS_SQL = f"""
SELECT city, station_id, date,
    {_FEATURE_VALUES},
    batch_id, written_at
FROM weather_daily_store
QUALIFY row_number() OVER (
    PARTITION BY city, station_id, date ORDER BY written_at DESC, batch_id DESC) = 1
"""

CURRENT_LABEL_ROWS_SQL = """
SELECT city, station_id, date,
    CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
    batch_id, written_at
FROM pm25_daily_store
QUALIFY row_number() OVER (
    PARTITION BY city, station_id, date ORDER BY written_at DESC, batch_id DESC) = 1
"""

COMPACT_STORES_SQL = f"""
WITH s AS (
    SELECT 'weather_daily_store' AS table_name, date FROM weather_daily_store
    UNION ALL SELECT 'pm25_daily_store', date FROM pm25_daily_store),
c AS (
    SELECT 'weather_daily_store' AS table_name, date FROM ({CURRENT_FEATURE_ROWS_SQL})
    UNION ALL SELECT 'pm25_daily_store', date FROM ({CURRENT_LABEL_ROWS_SQL})),
sm AS (SELECT table_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS stored_rows FROM s GROUP BY ALL),
cm AS (SELECT table_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS current_rows FROM c GROUP BY ALL)
SELECT table_name, month, stored_rows, current_rows FROM sm JOIN cm USING (table_name, month)
"""
