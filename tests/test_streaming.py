"""The streaming ingest: several triggers with a stop and restart equal the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from sensorcast.plans.ingest import DAILY_INCREMENT_SQL
from sensorcast.streaming.ingest import incremental_ingest_stream, ingest_stream, stream_labels
from tests.compare import assert_same, duck


def _land(folder: str, table, parts: list[slice], start: int) -> None:
    for i, part in enumerate(parts):
        pq.write_table(table.slice(part.start, part.stop - part.start), os.path.join(folder, f"part-{start + i:03d}.parquet"))


def test_restart_resumes_without_loss_or_double_counting(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(source, "payloads.parquet"))
    # Arrival order is shuffled so that newer fetches can land before older ones.
    table = table.take(list(reversed(range(table.num_rows))))
    n = table.num_rows
    landing = tempfile.mkdtemp(prefix="sensorcast-landing-")
    root = tempfile.mkdtemp(prefix="sensorcast-stream-")
    cut = [0, n // 4, n // 2, (3 * n) // 4, n]
    _land(landing, table, [slice(cut[0], cut[1]), slice(cut[1], cut[2])], 0)
    ingest_stream(spark, landing, root, files_per_trigger=1)
    _land(landing, table, [slice(cut[2], cut[3]), slice(cut[3], cut[4])], 2)
    # The last file arrives again under another name: its rows are delivered twice.
    _land(landing, table, [slice(cut[3], cut[4])], 9)
    ingest_stream(spark, landing, root, files_per_trigger=2)
    assert_same(stream_labels(spark, root), duck(source), DAILY_INCREMENT_SQL)
    before = sorted(stream_labels(spark, root).collect())
    ingest_stream(spark, landing, root)
    assert sorted(stream_labels(spark, root).collect()) == before


def test_table_folder_streams_like_a_single_file(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/payloads.parquet").repartition(3).write.parquet(f"{tmp_path}/payloads.parquet")
    from_folder = sorted(incremental_ingest_stream(spark, str(tmp_path)).collect())
    assert from_folder and from_folder == sorted(incremental_ingest_stream(spark, source).collect())
