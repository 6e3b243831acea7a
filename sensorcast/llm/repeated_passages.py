"""Removal of passages that occur more than once in a corpus, by sorting sampled suffixes.

A byte is removed if it lies in a string of ``span`` bytes that also starts at
another place, in the same document or another. Sorting every suffix would move
many times the corpus, so only sampled suffixes are sorted:

1. Each window of ``span`` bytes has an anchor: the place of the least hashed
   8-gram among its first ``LEAD`` places. The window's own text decides it, so
   equal windows have equal anchors. Neighbouring windows mostly share theirs.
2. A suffix is taken at each anchor. Its key hashes the leading bytes that all
   windows of that anchor contain; its context hashes all bytes they cover.
3. Spark's sampled splitters range-partition the suffixes by (key, context), each
   partition is sorted, and neighbours are compared, also across partitions.
   Equal contexts mean that every window there is repeated. An equal key with
   another context means that some may be.
4. Only for the latter, each window becomes a row of its own, and the same sort
   finds the equal ones.

No step gathers a group of equal suffixes, so a passage that a third of all
documents share costs as much as any other text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.stored import free_name, small, store
from sensorcast.llm.words import slices, utf8
from sensorcast.session import read_table

SPAN = 400
#: Places at the start of a window among which its anchor is chosen.
LEAD = 128
GRAM = 8
#: Window starts handled at once; longer texts are cut into overlapping pieces.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 27) - 1)
_BYTE = np.random.default_rng(20240607).integers(0, 1 << 64, 256, dtype=np.uint64)

_SUFFIX = "doc_id long, text_key long, first int, last int, key long, context long"
_MARKED = f"{_SUFFIX}, full boolean, open boolean, edge int, part int"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class _Rolling:
    """Hashes of any stretch of one piece of text, the same wherever the stretch lies."""

    up = _powers(_BASE, 4096)
    down = _powers(pow(_BASE, -1, 1 << 64), 4096)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if n >= len(_Rolling.up):
            _Rolling.up = _powers(_BASE, 2 * n)
            _Rolling.down = _powers(pow(_BASE, -1, 1 << 64), 2 * n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.down[start]
        return (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(data: np.ndarray, span: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(data) - span + 1, PIECE):
        yield start, data[start : start + PIECE + span - 1]


def _anchors(data: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """First and last window start, key and context of each anchor of one piece."""
    rolling, starts = _Rolling(data), len(data) - span + 1
    at = np.arange(len(data) - GRAM + 1)
    ranked = (rolling.of(at, at + GRAM) & ~_PLACE) | at.astype(np.uint64)
    anchor = (_least(ranked, LEAD)[:starts] & _PLACE).astype(np.int64)
    change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
    first, last = np.concatenate([[0], change]), np.concatenate([change - 1, [starts - 1]])
    anchor = anchor[first]
    key = rolling.of(anchor, anchor + span - LEAD + 1)
    before, wide = (anchor - first).astype(np.uint64), (last - first).astype(np.uint64)
    context = rolling.of(first, last + span) ^ (before * np.uint64(_BASE)) ^ (wide * np.uint64(0xD6E8FEB86659FD93))
    return first, last, key, context


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _rows(batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]], of: list[int]) -> list[pa.Array]:
    """Columns doc_id, text_key, first, last, key, context for the suffixes of the rows ``of``."""
    take = pa.array(np.repeat(np.array(of, np.int64), [len(p[0]) for p in parts]))
    joined = [np.concatenate(x) for x in zip(*parts)]
    return [
        batch.column("doc_id").take(take),
        batch.column("text_key").take(take),
        *(pa.array(x.astype(np.int32)) for x in joined[:2]),
        *(pa.array(x.view(np.int64)) for x in joined[2:]),
    ]


def _suffixes(span: int) -> Callable:
    """Suffix rows of each document. ``spare`` marks repeats of a context within one batch.

    Those are known to be repeated, so only the first of them has to be sorted.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            parts, of = [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                for start, piece in _pieces(np.frombuffer(text or b"", np.uint8), span):
                    first, last, key, context = _anchors(piece, span)
                    parts.append((first + start, last + start, key, context))
                    of.append(i)
            if not parts:
                continue
            columns = _rows(batch, parts, of)
            key, context = (np.concatenate([p[k] for p in parts]) for k in (2, 3))
            order = np.lexsort((context, key))
            same = (key[order][1:] == key[order][:-1]) & (context[order][1:] == context[order][:-1])
            full, spare = np.zeros(len(key), bool), np.zeros(len(key), bool)
            spare[order[1:]] = same
            full[order[1:]] = same
            full[order[:-1]] |= same
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(full), pa.array(spare)],
                names=["doc_id", "text_key", "first", "last", "key", "context", "full", "spare"],
            )

    return scan


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with its neighbours.

    Keeps rows that share the key with a neighbour, and the partition's first and
    last row (``edge`` 1 and 2, 3 if it is the only one), whose outer neighbours lie in other partitions.
    """
    part, held, began = TaskContext.get().partitionId(), None, False
    names = ["doc_id", "text_key", "first", "last", "key", "context", "full", "open", "edge", "part"]

    def keep(table: pa.Table) -> Iterator[pa.RecordBatch]:
        wanted = _any(table)
        if wanted.any():
            yield from table.filter(pa.array(wanted)).to_batches()

    def _any(table: pa.Table) -> np.ndarray:
        full, open_, edge = (table.column(n).to_numpy() for n in ("full", "open", "edge"))
        return full | open_ | (edge > 0)

    for batch in batches:
        if not batch.num_rows:
            continue
        n = batch.num_rows
        table = pa.table(
            [*(batch.column(c) for c in names[:7]), pa.array(np.zeros(n, bool)), pa.array(np.zeros(n, np.int32)), pa.array(np.full(n, part, np.int32))],
            names=names,
        )
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        key, context, full, open_, edge = (table.column(c).to_numpy().copy() for c in ("key", "context", "full", "open", "edge"))
        near = key[1:] == key[:-1]
        same = near & (context[1:] == context[:-1])
        for flag, hit in ((full, same), (open_, near & ~same)):
            flag[1:] |= hit
            flag[:-1] |= hit
        if not began:
            edge[0], began = 1, True
        table = pa.table([*(table.column(c) for c in names[:6]), full, open_, edge, table.column("part")], names=names)
        held = table.slice(table.num_rows - 1)
        yield from keep(table.slice(0, table.num_rows - 1))
    if held is not None:
        edge = held.column("edge").to_numpy() + 2
        yield from held.set_column(8, "edge", pa.array(edge.astype(np.int32))).to_batches()


def _neighbours(rows: DataFrame, name: str) -> DataFrame:
    """Sort stored suffix rows over the cluster and mark those with an equal neighbour.

    ``full``: a neighbour has the same key and context; ``open``: the same key only.
    Two rows of each partition come to the driver, to be compared across partitions.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "key", "context").sortWithinPartitions("key", "context")
    marked = store(ordered.mapInArrow(_compare, _MARKED), name)
    edges = [r.asDict() for r in marked.where("edge > 0").orderBy("part", "edge").collect()]
    for left, right in zip(edges, edges[1:]):
        if left["part"] != right["part"] and left["key"] == right["key"]:
            flag = "full" if left["context"] == right["context"] else "open"
            left[flag] = right[flag] = True
    outer = spark.createDataFrame([tuple(e.values()) for e in edges], _MARKED)
    return marked.where("edge = 0").unionByName(outer).where("full or open")


def _windows(span: int) -> Callable:
    """One row for each window of the open suffixes: its hash is the key, the suffix's key the context."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            parts, of = [], []
            for i, (text, suffixes) in enumerate(zip(utf8(batch.column("text")), batch.column("suffixes").to_pylist())):
                data = np.frombuffer(text, np.uint8)
                for s in suffixes:
                    start = np.arange(s["last"] - s["first"] + 1)
                    hashed = _Rolling(data[s["first"] : s["last"] + span]).of(start, start + span)
                    start = start + s["first"]
                    parts.append((start, start, hashed, np.full(len(start), s["key"], np.int64).view(np.uint64)))
                    of.append(i)
            if parts:
                columns = [*_rows(batch, parts, of), pa.array(np.zeros(sum(len(p[0]) for p in parts), bool))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "first", "last", "key", "context", "full"])

    return scan


def _merge(span: int) -> Callable:
    """Join the repeated windows of each document into maximal runs of bytes."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for windows in batch.column("windows"):
                first, last = (np.asarray(windows.values.field(k)) for k in (0, 1))
                order = np.argsort(first, kind="stable")
                first, end = first[order], np.maximum.accumulate(last[order] + span)
                cut = np.flatnonzero(first[1:] > end[:-1]) + 1
                runs.append(np.stack([first[np.r_[0, cut]], end[np.r_[cut - 1, len(end) - 1]]], 1).ravel().tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(runs, pa.list_(pa.int32()))],
                names=["doc_id", "text_key", "runs"],
            )

    return merge


def repeated_runs(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Runs of repeated bytes: doc_id, text_key (hash of the text), runs (start, end, start, end, ...).

    Documents without any have no row. Rows that share an id are told apart by
    their text; whole repeated rows count as repeats of each other.
    """
    if span < 2 * LEAD:
        raise ValueError(f"span must be at least {2 * LEAD} bytes")
    texts = keyed(docs)
    suffixes = store(
        texts.where(F.octet_length("text") >= span).mapInArrow(_suffixes(span), f"{_SUFFIX}, full boolean, spare boolean"),
        "suffixes",
    )
    marked = _neighbours(suffixes.where("not spare").drop("spare"), "suffix-marks")
    opened = store(
        marked.where("open").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last", "key")).alias("suffixes")),
        "open-suffixes",
    )
    windows = store(
        same_text(texts.join, small(opened), "inner").mapInArrow(_windows(span), f"{_SUFFIX}, full boolean"), "windows"
    )
    found = [suffixes.where("spare"), marked.where("full"), _neighbours(windows, "window-marks").where("full")]
    columns = ["doc_id", "text_key", "first", "last"]
    repeated = found[0].select(columns).unionByName(found[1].select(columns)).unionByName(found[2].select(columns))
    grouped = repeated.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    return store(grouped.mapInArrow(_merge(span), "doc_id long, text_key long, runs array<int>"), "repeated-runs")


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text with a hash of the text, which tells rows of one id apart."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))


def same_text(join: Callable, other: DataFrame, how: str) -> DataFrame:
    """Join rows of the same document; null ids match each other."""
    other = other.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_key", "_key")
    joined = join(other, F.expr("text_key = _key and doc_id <=> _id"), how)
    return joined.drop("_id", "_key")


def _cut(text: bytes, runs: list[int] | None) -> bytes:
    if not runs:
        return text
    bounds = [0, *runs, len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        out = []
        for text, runs in zip(utf8(batch.column("text")), batch.column("runs").to_pylist()):
            text, runs = text or b"", runs or []
            removed = sum(runs[1::2]) - sum(runs[::2])
            out.append((len(text), removed, len(runs) // 2, hashlib.sha256(_cut(text, runs)).hexdigest()))
        columns = list(zip(*out)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document of ``documents`` is repeated, and a digest of what is left.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the remaining bytes). A null text counts as empty.
    """
    docs = read_table(spark, source, "documents")
    joined = same_text(keyed(docs).join, small(repeated_runs(docs)), "left")
    return joined.mapInArrow(_report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _remaining(runs_column: str) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            names = batch.schema.names
            texts = [
                None if text is None else _cut(text, runs).decode("utf-8", "ignore")
                for text, runs in zip(utf8(batch.column("text")), batch.column(runs_column).to_pylist())
            ]
            batch = batch.set_column(names.index("text"), "text", pa.array(texts, pa.string()))
            yield batch.select([n for n in names if n != runs_column])

    return cut


def without_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and other columns stay.

    A character that a cut splits goes too. ``n_chars``, if there, is counted anew.
    """
    of, key, runs = (free_name(docs, n) for n in ("_of", "_key", "_runs"))
    found = small(repeated_runs(docs, span)).toDF(of, key, runs)
    same = (F.xxhash64(docs["text"]) == F.col(key)) & docs["doc_id"].cast("long").eqNullSafe(F.col(of))
    cut = docs.join(found, same, "left").drop(of, key).mapInArrow(_remaining(runs), docs.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut
