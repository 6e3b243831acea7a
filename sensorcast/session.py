"""Reading the landed tables and finding the shared working folder."""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.schemas import TABLE_SCHEMAS

WORK_DIR_CONF = "sensorcast.work.dir"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one landed table ``<source>/<name>.parquet`` with its declared schema."""
    path = f"{source.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Folder for tables, models and checkpoints that later jobs and sessions read back.

    This is the folder named by ``spark.checkpoint.dir`` itself, not the subfolder
    that Spark adds to it for one session, so a later session finds what an earlier
    one stored. Only a purely local master may go without the setting: it gets a
    fresh temporary folder. A cluster session without it is an error, because
    executors would write to their own disks.
    """
    conf = spark.sparkContext.getConf()
    chosen = spark.conf.get(WORK_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if chosen:
        return chosen
    session_folder = spark.sparkContext.getCheckpointDir()
    if session_folder:
        chosen = os.path.dirname(session_folder.rstrip("/"))
    elif re.fullmatch(r"local(\[.*\])?", conf.get("spark.master", "")):
        chosen = tempfile.mkdtemp(prefix="sensorcast-")
        spark.sparkContext.setCheckpointDir(chosen)
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.conf.set(WORK_DIR_CONF, chosen)
    return chosen


def stored_columns(spark: SparkSession, source: str, name: str) -> list[str]:
    """Columns that the files of a landed table really have, whatever its declared schema."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet").columns


def children(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in ``folder``, in whichever file system it lies; none if there is no such folder."""
    system, make = _files(spark, folder)
    where = make(folder)
    return sorted(s.getPath().getName() for s in system.listStatus(where)) if system.exists(where) else []


def _files(spark: SparkSession, folder: str):
    """The Hadoop file system that holds ``folder``, and a function making its paths."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(folder).getFileSystem(spark._jsc.hadoopConfiguration()), make


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file at or below ``path`` with its length and time of change; hidden files don't count."""
    system, make = _files(spark, path)
    found = {}
    if system.exists(make(path)):
        listed = system.listFiles(make(path), True)
        while listed.hasNext():
            status = listed.next()
            name = status.getPath().toString()
            if status.getPath().getName()[0] not in "._":
                found[name] = f"{status.getLen()}-{status.getModificationTime()}"
    return found


def move(spark: SparkSession, folder: str, to: str) -> None:
    """Give ``folder`` its final name in one step; the name must be free."""
    system, make = _files(spark, folder)
    system.mkdirs(make(to).getParent())
    if system.exists(make(to)) or not system.rename(make(folder), make(to)):
        raise OSError(f"could not move {folder} to {to}")


def drop_draft(spark: SparkSession, draft: str) -> None:
    """Delete a folder that the caller has just written and no longer needs."""
    system, make = _files(spark, draft)
    system.delete(make(draft), True)


def new_run(folder: str) -> str:
    """A folder of its own for one run of a job below ``folder``; names sort by time."""
    return f"{folder.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, folder: str, last: str = "") -> str | None:
    """The newest run below ``folder`` that is complete: its table ``last``, written at the end, is there."""
    runs = (f"{folder.rstrip('/')}/{name}" for name in reversed(children(spark, folder)))
    return next((run for run in runs if "_SUCCESS" in children(spark, f"{run}/{last}".rstrip("/"))), None)


def recorded(spark: SparkSession, folder: str, spec: dict) -> dict:
    """The settings kept in ``folder``. The first caller's ``spec`` is stored; later ones get it back."""
    if "_SUCCESS" not in children(spark, folder):
        row = spark.range(0, 1, 1, 1).select(F.lit(json.dumps(spec)).alias("value"))
        row.write.mode("append").text(folder)
    return json.loads(spark.read.text(folder).first().value)


def source_folder(spark: SparkSession, source: str, purpose: str) -> str:
    """A folder under the working folder that belongs to one source and purpose.

    Jobs over the same landed source share it, so a model fitted by one job is
    found by the next; different sources never collide.
    """
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha256(where.encode()).hexdigest()[:16]
    return f"{work_dir(spark).rstrip('/')}/{purpose}/{tag}"
