"""A trie of conversations: what their openings share, and what sharing them saves.

A node is a sequence of turns that some conversation starts with. Its digest chains
the digest of its parent with its last turn.

1. Conversations are range-partitioned by id, and each task builds shards: tries of
   complete conversations. The distinct digests of a shard get slots, dense
   numbers in which a parent comes before its children.
2. Counts are added up over the shards by digest, so an opening that a third of all
   conversations share is one row for each shard. A second hash verifies that no
   digest stands for two nodes.
3. Each node belongs to its smallest member, and so to one shard. There its figures
   are scattered into flat arrays and summed through the array of parent slots, the
   deepest nodes first. A shard holds all ancestors of its nodes, so its sums only
   have to be added to those of the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.stored import store
from sensorcast.llm.words import slices, spaced_words, utf8

#: A shard ends with the conversation that brings it to so many nodes and endings.
SHARD = 200_000

_SHARD_ROW = "shard long, slot int, parent int, key binary, proof long, depth long, conv_id long, members long, ended long, words long, ends binary"
_KINDS = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
_NAMES = [c.split()[0] for c in _SHARD_ROW.split(", ")]


class _Shard:
    """A trie of some conversations that come in ascending order of id."""

    def __init__(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.parent, self.proof, self.depth, self.first, self.members, self.words = [], [], [], [], [], []
        self.ends: dict[int, list[int]] = {}
        self.size = 0

    def step(self, conv: int, at: int, key: bytes, proof: int, words: int) -> int:
        """Count ``conv`` as a member of the node ``key`` below slot ``at`` and return its slot."""
        slot = self.slots.setdefault(key, len(self.slots))
        if slot == len(self.members):
            depth = self.depth[at] + 1 if at >= 0 else 0
            for column, value in zip((self.parent, self.proof, self.depth, self.first, self.members, self.words), (at, proof, depth, conv, 0, words)):
                column.append(value)
            self.size += 1
        self.members[slot] += 1
        return slot

    def end(self, conv: int, at: int) -> None:
        self.ends.setdefault(at, []).append(conv)
        self.size += 1

    def rows(self, number: int) -> pa.RecordBatch:
        n = len(self.slots)
        ended = [len(self.ends.get(k, ())) for k in range(n)]
        ids = [",".join(map(str, self.ends[k])).encode() if k in self.ends else None for k in range(n)]
        columns = [[number] * n, range(n), self.parent, list(self.slots), self.proof, self.depth, self.first, self.members, ended, self.words, ids]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS)], names=_NAMES)


def _build(size: int) -> Callable:
    """Tries of a partition that is sorted by conversation and turn."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, now, at, key = _Shard(), TaskContext.get().partitionId() << 32, None, 0, b""
        for batch in slices(batches, "text"):
            for conv, role, text in zip(batch.column("conv_id").to_pylist(), utf8(batch.column("role")), utf8(batch.column("text"))):
                if conv != now:
                    if now is not None:
                        shard.end(now, at)
                        if shard.size >= size:
                            yield shard.rows(number)
                            shard, number = _Shard(), number + 1
                    now, key = conv, b""
                    at = shard.step(conv, -1, key, 0, 0)
                if role is None and text is None:
                    continue
                role, text = role or b"", text or b""
                turn = key + len(role).to_bytes(8, "little") + role + text
                key = xxhash.xxh3_128_digest(turn)
                proof = xxhash.xxh64_intdigest(turn, 12) - (1 << 63)
                at = shard.step(conv, at, key, proof, len(spaced_words(text)))
        if now is not None:
            shard.end(now, at)
            yield shard.rows(number)

    return build


def subtree_sums(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Add each slot's row of ``values`` to all slots above it, the deepest first."""
    total = values.copy()
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if len(level) and depth[level[0]] > 0:
            np.add.at(total, parent[level], total[level])
    return total


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each shard of a partition sorted by shard and slot: those of its own nodes, at all their ancestors."""
    now, held = None, []

    def done() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        parent, depth, first, owner, members, ended, words = (
            rows.column(c).to_numpy() for c in ("parent", "depth", "conv_id", "owner", "all_members", "all_ended", "words")
        )
        own = first == owner
        # All members of a leaf end there.
        sums = subtree_sums(parent, depth, np.stack([own & (members == ended), own * (members - 1) * words], 1).astype(np.int64))
        children = np.bincount(parent[own & (parent >= 0)], minlength=len(parent))
        above = pa.array(owner[parent], mask=parent < 0)
        columns = [rows.column("key"), rows.column("owner"), rows.column("depth"), above, rows.column("all_members"), children, sums[:, 0], sums[:, 1]]
        names = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        yield from pa.table(columns, names=names).to_batches()

    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                if held and shards[start] != now:
                    yield from done()
                    held = []
                now = shards[start]
                held.append(batch.slice(start, end - start))
    if held:
        yield from done()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids that end at a node, from pieces in ascending order; no node's ids are held at once."""
    now, digest = None, None
    for batch in slices(batches, "ends"):
        found = []
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key == now:
                digest.update(b",")
            else:
                found += [(now, digest.hexdigest())] if digest else []
                now, digest = key, hashlib.sha256()
            digest.update(ends)
        if found:
            yield _ends_batch(found)
    if digest:
        yield _ends_batch([(now, digest.hexdigest())])


def _ends_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    keys, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])


def conversation_trie(turns: DataFrame, shard: int = SHARD) -> DataFrame:
    """The nodes of the trie of conversations given as conv_id, turn, role and text.

    Turns are ordered by ``turn``, nulls first, equal ones by role and text; repeated
    rows are repeated turns. A null role or text is empty. A row with neither is no
    turn, but its conversation counts, at least as a member of the root. A table
    without conversations has no nodes.

    Returns for each node conv_id (its smallest member), depth, parent_conv_id (null
    for the root), n_convs, n_children, n_leaves (childless nodes from here down),
    saved_tokens (words of last texts from here down that all members but one share)
    and ends_sha256 (of the ids of conversations that end here, ascending, joined by
    commas). A task holds a single conversation's nodes, but never its texts.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.repartitionByRange(parts, "conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    shards = store(rows.select("conv_id", "role", "text").mapInArrow(_build(shard), _SHARD_ROW), "conversation-shards")

    proven = F.when(F.min("proof") == F.max("proof"), F.min("conv_id")).otherwise(F.raise_error(F.lit("two openings have one digest")).cast("long"))
    known = shards.groupBy("key").agg(proven.alias("owner"), F.sum("members").alias("all_members"), F.sum("ended").alias("all_ended"))
    placed = shards.drop("ends", "proof", "members", "ended").join(known, "key")
    placed = placed.repartition(parts, "shard").sortWithinPartitions("shard", "slot")
    counts = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    sums = placed.mapInArrow(_accumulate, f"key binary, {counts}")

    ended = shards.where("ends is not null").select("key", "conv_id", "shard", "ends").repartition(parts, "key")
    ends = ended.sortWithinPartitions("key", "shard").select("key", "ends").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    nodes = sums.unionByName(ends, allowMissingColumns=True).groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
    return nodes.drop("key")
