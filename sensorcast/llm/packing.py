"""Best-fit packing of tokenized documents into training sequences of one length.

A sequence holds no two documents of one source or of one cluster of duplicates.
Documents longer than a sequence fill whole ones, and the rest of each is packed:
longest first, into the open sequence with the least room that is enough and that
holds nothing in conflict. Each sequence carries a bitmap of its sources and one
of its clusters, and the search moves on to the next larger room until both allow
the document. Hashed shards of about ``SHARD`` documents are packed independently,
so a source or cluster with a third of all rows is spread over all of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.near_duplicates import SKETCH_ROW, near_duplicate_groups, shingle_set, sketched
from sensorcast.llm.stored import store
from sensorcast.llm.unigram_counts import count_tokens, piece_counter, vocabulary_path
from sensorcast.llm.words import slices, utf8
from sensorcast.session import read_table

LENGTH = 4096
SHARD = 4096
#: Distinct words that a task remembers before it starts anew; bounds memory, never results.
DISTINCT = 500_000


class Piece(NamedTuple):
    """Part of a document: where it lies in the document and in its sequence."""

    row: int
    first_token: int
    n_tokens: int
    sequence: int
    offset: int


def pack(lengths: list[int], sources: list, clusters: list, length: int = LENGTH) -> list[Piece]:
    """Pack documents given by token count, source and cluster. A null source or cluster conflicts with nothing."""
    bit: dict = {}
    masks = [
        (0 if s is None else 1 << bit.setdefault(("source", s), len(bit)), c) for s, c in zip(sources, clusters)
    ]
    twins: dict = {}
    for _, c in masks:
        twins[c] = twins.get(c, 0) + 1
    cluster_bit: dict = {}
    pieces: list[Piece] = []
    room: list[tuple[int, int]] = []  # (room left, sequence), the least room first
    held: dict[int, tuple[int, int]] = {}
    n = 0
    rests = []
    for row, tokens in enumerate(lengths):
        whole = tokens // length
        for k in range(whole):
            pieces.append(Piece(row, k * length, length, n, 0))
            n += 1
        if tokens % length:
            rests.append((tokens % length, row))
    for tokens, row in sorted(rests, key=lambda r: (-r[0], r[1])):
        source, cluster = masks[row]
        # Only clusters with several members here can be in conflict.
        twin = 0 if cluster is None or twins[cluster] == 1 else 1 << cluster_bit.setdefault(cluster, len(cluster_bit))
        at = bisect_left(room, (tokens, -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & twin):
            at += 1
        left, sequence = room.pop(at) if at < len(room) else (length, n)
        if sequence == n:
            n += 1
        has = held.get(sequence, (0, 0))
        held[sequence] = has[0] | source, has[1] | twin
        pieces.append(Piece(row, lengths[row] - tokens, tokens, sequence, length - left))
        if left > tokens:
            insort(room, (left - tokens, sequence))
    return pieces


def _pack_shards(length: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each shard of a partition that is sorted by shard."""
        shard, rows = None, []

        def done() -> Iterator[pa.RecordBatch]:
            if rows:
                ids, tokens, sources, clusters = zip(*rows)
                pieces = pack(tokens, sources, clusters, length)
                doc, first, n, sequence, offset = zip(*pieces)
                columns = [[shard] * len(pieces), sequence, offset, [ids[d] for d in doc], first, n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["shard", "sequence", "offset", "doc_id", "first_token", "n_tokens"]
                )

        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != shard:
                    yield from done()
                    shard, rows = key, []
                rows.append(row)
        yield from done()

    return shards


def pack_documents(docs: DataFrame, length: int = LENGTH, cluster: str | None = None) -> DataFrame:
    """Where each part of each document goes: shard, sequence, offset, doc_id, first_token, n_tokens.

    Every document ends with one more token, so an empty or null text takes one.
    ``cluster`` names a column with the duplicate cluster, such as the component
    id of near-duplicate groups; without it, documents of equal text form one.
    A table without ``source`` has no conflicts between sources.
    """
    twin = F.col(cluster).cast("string") if cluster else F.xxhash64("text").cast("string")
    return _packed(docs, count_tokens(docs.select("doc_id", "text", _source(docs), twin.alias("cluster"))), length)


def _measure(model: str | None) -> Callable:
    """Tokens and shingle sketch of each text, from one pass over its words.

    Each distinct word is hashed and its tokens are counted once. Tokens never
    join across white space, so a text has those of its words.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model or vocabulary_path())
        places, hashes, tokens = {}, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches, "text", 4 << 20):
            if len(places) > DISTINCT:
                places, hashes, tokens = {}, hashes[:0], tokens[:0]
            split = [text.split() if text else [] for text in utf8(batch.column("text"))]
            new = list(set().union(*split).difference(places))
            places.update(zip(new, range(len(places), len(places) + len(new))))
            hashes = np.append(hashes, np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in new), np.uint64, len(new)))
            tokens = np.append(tokens, np.fromiter((counter.text(w.decode())[0] for w in new), np.int64, len(new)))
            counter.known.clear()
            at = [np.fromiter(map(places.__getitem__, words), np.int64, len(words)) for words in split]
            columns = {"n_tokens": pa.array([int(tokens[k].sum()) for k in at], pa.int64()), **sketched([shingle_set(hashes[k]) for k in at])}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("doc_id", "source", "equal")} | columns)

    return measure


def pack_copies_apart(docs: DataFrame, length: int = LENGTH, model: str | None = None) -> DataFrame:
    """As ``pack_documents``, with each group of near duplicates as a cluster. ``model`` is as for ``count_tokens``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", _source(docs), F.xxhash64("text").cast("string").alias("equal"))
    columns = f"doc_id long, source string, equal string, n_tokens long, {SKETCH_ROW}"
    measured = store(texts.mapInArrow(_measure(model), columns), "measured-texts")
    grouped = near_duplicate_groups(docs, sketches=measured)
    # Texts without words and rows without an id may have no group; equal ones among them still form a cluster.
    group = F.when(F.col("n_shingles") > 0, F.col("component_id").cast("string"))
    return _packed(docs, grouped.withColumn("cluster", F.coalesce(group, F.concat(F.lit("="), "equal"))), length)


def _source(docs: DataFrame) -> Column:
    return (F.col("source") if "source" in docs.columns else F.lit(None)).cast("string").alias("source")


def _packed(docs: DataFrame, counted: DataFrame, length: int) -> DataFrame:
    """Pack ``docs`` by their rows of doc_id, n_tokens, source and cluster."""
    shards = max(1, -(-docs.count() // SHARD))
    rows = counted.select(
        F.pmod(F.xxhash64("doc_id", "n_tokens", "cluster"), F.lit(shards)).alias("shard"),
        "doc_id",
        (F.col("n_tokens") + 1).alias("tokens"),
        "source",
        "cluster",
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "shard long, sequence long, offset long, doc_id long, first_token long, n_tokens long"
    ordered = rows.repartition(parts, "shard").sortWithinPartitions("shard", "doc_id", "tokens", "source", "cluster")
    return ordered.mapInArrow(_pack_shards(length), schema)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of ``LENGTH`` tokens; see ``pack_copies_apart``."""
    return pack_copies_apart(read_table(spark, source, "documents"))
