"""Near-duplicate documents by bottom-k sketches and exact comparison of shingle sets.

Documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least ``percent`` / 100. One hash function orders the shingles.

1. Documents with equal sets form a class, and one stands for each class.
2. A sketch keeps the ``SKETCH`` least hashes of a set. Two linked sets share at
   least ``shared_values(percent)`` of them, but for a chance below ``MISSED``. With
   s for this number, they share one of each sketch's ``SKETCH`` - s + 1 rarest
   values. The inverted lists of only those values hold candidates, so a passage that many documents
   quote makes no candidates by itself.
3. Documents that share such a list, directly or in a chain, form a neighbourhood.
   The union of two sketches estimates the similarity and filters pairs there;
   the full sets decide. A neighbourhood is searched outwards from one document
   at a time, and what a search has reached is not compared again.
4. A neighbourhood above ``BLOCK`` documents is cut into blocks, and each pair of
   blocks is a group of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.llm.components import components
from sensorcast.llm.stored import free_name, small, store
from sensorcast.llm.words import WordHashes, slices, spaced_words, utf8
from sensorcast.session import read_table

WORDS = 5
PERCENT = 80
SKETCH = 24
MISSED = 2e-6
BLOCK = 4096

_ODD = [np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % (1 << 64)) for k in range(WORDS)]


def shared_values(percent: int) -> int:
    """How many values the sketches of two linked sets have in common at least, but for a chance below ``MISSED``.

    Each of the ``SKETCH`` least hashes of both sets together is in both with a chance of their similarity.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"similarity of {percent} percent; sketches find 50 to 100")
    p, n, below = percent / 100, 0, 0.0
    while n < SKETCH and (below := below + comb(SKETCH, n) * p**n * (1 - p) ** (SKETCH - n)) < MISSED:
        n += 1
    return n


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of each run of five words, or of the whole text if it has fewer."""
    n = max(1, len(words) - WORDS + 1) if len(words) else 0
    value = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for k in range(min(WORDS, len(words))):
        value = (value ^ (words[k : k + n] * _ODD[k])) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(31)
    return np.unique(value)


SKETCH_ROW = "n_shingles long, set_key binary, sketch array<long>"


def sketched(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """The columns of ``SKETCH_ROW`` for some shingle sets."""
    return {
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
        "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
    }


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches, "text", 8 << 20):
        sets = [shingle_set(hashes.of(spaced_words(t))) for t in utf8(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **sketched(sets)})


def _neighbourhoods(classes: DataFrame, percent: int) -> DataFrame:
    """Documents that share a rare sketch value, by chains: node, root."""
    values = classes.select("doc_id", F.size("sketch").alias("kept"), "n_shingles", F.explode("sketch").alias("value"))
    common = store(values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "common-values")
    # Values of one document alone come first in the order of rarity, and link nothing.
    shared = values.join(small(common), "value")
    must = F.least(F.lit(shared_values(percent)), F.ceil(F.col("n_shingles") * F.lit(percent) / 100))
    by_doc = Window.partitionBy("doc_id")
    rank = F.row_number().over(by_doc.orderBy("n", "value")) + F.col("kept") - F.count("*").over(by_doc)
    lists = store(shared.withColumn("rank", rank).where(F.col("rank") <= F.col("kept") - must + 1).select("value", "doc_id"), "lists")
    first = store(lists.groupBy("value").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "list-heads")
    return components(lists.join(small(first), "value").select(F.col("doc_id").alias("a"), "b").distinct())


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each non-empty set the index of the first set that links reach, directly or in a chain."""
    sizes = np.array([len(s) for s in sets])
    least_shared = shared_values(percent)
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    start = np.cumsum(sizes) - sizes
    # A set of which too much occurs nowhere else has no link.
    shared = np.add.reduceat(count[code] > 1, start, dtype=np.int64)
    waiting = np.flatnonzero(100 * shared >= percent * sizes)
    # The sketches as codes; the last code stands for the missing values of a short one.
    sketches = np.full((len(sets), SKETCH), len(values))
    for k in range(SKETCH):
        has = sizes > k
        sketches[has, k] = code[start[has] + k]
    marked = np.zeros(len(values) + 1, bool)
    group = np.arange(len(sets))
    while len(waiting):
        root, frontier, waiting = waiting[0], [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            k = frontier.pop()
            small_, large = np.minimum(sizes[waiting], sizes[k]), np.maximum(sizes[waiting], sizes[k])
            near = waiting[100 * small_ >= percent * large]
            marked[sketches[k]] = True
            marked[-1] = False
            near = near[marked[sketches[near]].sum(1) >= np.minimum(least_shared, -(-np.minimum(sizes[near], sizes[k]) * percent // 100))]
            marked[code[start[k] : start[k] + sizes[k]]] = True
            if 8 * len(near) > len(sets):
                common = np.add.reduceat(marked[code], start, dtype=np.int64)[near]
            else:
                common = np.array([np.count_nonzero(marked[code[start[j] : start[j] + sizes[j]]]) for j in near], np.int64)
            marked[code[start[k] : start[k] + sizes[k]]] = False
            hit = near[100 * common >= percent * (sizes[near] + sizes[k] - common)]
            group[hit] = root
            frontier.extend(hit.tolist())
            waiting = np.setdiff1d(waiting, hit, assume_unique=True)
    return group


def _search(percent: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the documents of each group of a partition sorted by ``part``."""
        hashes, part, ids, sets = WordHashes(), None, [], []

        def done() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                root = linked_groups(sets, percent)
                of = np.array(ids)
                least = np.full(len(of), np.iinfo(np.int64).max)
                np.minimum.at(least, root, of)
                linked = least[root] != of
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(of[linked]), pa.array(least[root][linked])], names=["a", "b"])

        for batch in batches:
            for key, doc, text in zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                if key != part:
                    yield from done()
                    part, ids, sets = key, [], []
                shingles = shingle_set(hashes.of(spaced_words(text)))
                if len(shingles):
                    ids.append(doc)
                    sets.append(shingles)
        yield from done()

    return search


def _links(docs: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Chains of exact links within each neighbourhood: a, b."""
    size = near.groupBy("root").agg((F.count("*") + 1).alias("n"))
    roots = size.select(F.col("root").alias("doc_id"), "root", "n")
    members = near.join(size, "root").select(F.col("node").alias("doc_id"), "root", "n").unionByName(roots)
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.concat_ws("-", "root", F.least(own, k), F.greatest(own, k)))
    members = store(members.select(F.col("doc_id").alias("_id"), F.explode(pairs).alias("part")), "neighbourhoods")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small(members), F.expr("doc_id = _id")).drop("_id")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_search(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, sketches: DataFrame | None = None) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id, kept.

    Documents with a similarity of at least ``percent`` / 100 are linked.
    ``component_id`` is the least doc_id that links reach. Null and empty texts
    have no shingles and link with nothing. Rows that repeat an id share its
    group; rows with a null id are grouped by equal sets only.
    ``sketches`` may give a stored table of the same documents with the columns of
    ``SKETCH_ROW``; the result then has its other columns too.
    """
    if sketches is None:
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        sketches = store(texts.mapInArrow(_sketches, f"doc_id long, {SKETCH_ROW}"), "sketches")
    others = [c for c in sketches.columns if c not in ("doc_id", "n_shingles", "set_key", "sketch")]
    classes = store(
        sketches.where("set_key is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), F.first("sketch").alias("sketch")),
        "classes",
    )
    # A class is represented by its least document, so each representative's text has the class's set.
    links = components(_links(docs, _neighbourhoods(classes.where("doc_id is not null"), percent), percent))
    grouped = classes.join(small(links), F.expr("doc_id = node"), "left").where("n > 1 or root is not null")
    grouped = store(grouped.select(F.col("set_key").alias("_key"), F.coalesce("root", "doc_id").alias("_root")), "groups")
    joined = sketches.join(small(grouped), F.expr("set_key = _key"), "left")
    component = F.coalesce("_root", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), *others)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of the whole ``documents`` table at a similarity of 0.85; see ``near_duplicate_groups``."""
    return near_duplicate_groups(read_table(spark, source, "documents"), 85)


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group: the one with the least id.

    Rows that repeat an id are one document and stay or go together. Rows with a null id stay.
    """
    gone = near_duplicate_groups(docs, percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    name = free_name(docs, "_gone")
    gone = small(store(gone, "duplicates")).toDF(name)
    return docs.join(gone, docs["doc_id"].cast("long") == F.col(name), "left_anti")
