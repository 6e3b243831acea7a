"""Document fingerprints from terms of middling frequency (I-Match with several lexicons).

The lexicon holds the terms that stand in a chosen share of all documents: those
in nearly every document say nothing, and those in a handful are often slips. A
document is its distinct lexicon terms in order. Random subsets of the lexicon,
from dense to sparse, each hash the terms they hold, so an edit changes only the
subsets that hold an edited term. Texts without a lexicon term use all their terms.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.words import CACHED_WORDS, WordHashes, plain_words, slices, utf8
from sensorcast.session import read_table

#: Share of all documents that hold a lexicon term, at least and at most. The lexicon has at
#: most (mean number of distinct terms of a document) / LEAST terms, whatever the corpus size.
LEAST, MOST = 0.002, 0.1
#: Share of the lexicon in each subset: eight subsets for each of nine densities.
SHARES = np.repeat(0.5 ** np.arange(1, 10), 8)

_SEEDS = np.random.default_rng(77).integers(0, 1 << 64, len(SHARES), dtype=np.uint64)
_LIMITS = (SHARES * 2.0**64).astype(np.uint64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        hashes = WordHashes().of(list(counts)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(list(counts.values()), pa.int64())], names=["term", "n"])

    for batch in slices(batches, "text", 4 << 20):
        for text in utf8(batch.column("text")):
            counts.update(set(plain_words(text)))
        if len(counts) > CACHED_WORDS:
            yield rows()
            counts.clear()
    if counts:
        yield rows()


def lexicon(docs: DataFrame, least: float = LEAST, most: float = MOST) -> np.ndarray:
    """Sorted hashes of the terms within the frequency band, counted over all documents."""
    n = docs.count()
    counts = docs.select("text").mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = counts.where((F.col("n") >= max(2, least * n)) & (F.col("n") <= most * n)).select("term").toPandas()
    return np.sort(kept["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One 16-bit hash for each subset of the lexicon ``known``; 0 where the text has none of its terms."""
    terms = np.unique(terms)
    if len(known):
        banded = terms[known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms]
        terms = banded if len(banded) else terms
    out = np.zeros(len(SHARES), np.uint64)
    for at in range(0, len(terms), 4096):
        mixed = (terms[at : at + 4096, None] ^ _SEEDS) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out += np.where(mixed < _LIMITS, (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1), 0).sum(0, dtype=np.uint64)
    return np.where(out > 0, (out >> np.uint64(48)) % np.uint64(65535) + np.uint64(1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among the sparse subsets that hold a term of either text; 1 for equal fingerprints.

    Dense subsets differ at the first edit, so only densities at which at most
    half the subsets hold a term count, or else the sparsest.
    """
    if np.array_equal(a, b):
        return 1.0
    either = (a > 0) | (b > 0)
    dense = either.reshape(-1, 8).sum(1) > 4
    first = min(int(dense.sum()), len(dense) - 3) * 8
    held = either[first:]
    return float((held & (a[first:] == b[first:])).sum() / held.sum()) if held.any() else 0.0


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents in descending order of id over all partitions; each partition ends with a borrowed row, its successor.

    Only the bounds of the ranges and one id for each range come to the driver.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ids = docs.select(rank.alias("rank"))
    bounds = sorted(set(ids.approxQuantile("rank", [k / parts for k in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("rank"))) if bounds else F.lit(0)
    tops = ids.groupBy(place.alias("part")).agg(F.max("rank").alias("top")).orderBy("part").collect()
    # The next document after a range is the highest of the range below; after the lowest comes the very first.
    lent = [(below.top, above.part) for below, above in zip(tops, [*tops[1:], *tops[:1]])]
    # One row for each range, so its size is bounded by the number of partitions.
    borrowers = F.broadcast(docs.sparkSession.createDataFrame(lent, "top long, borrower int"))
    rows = docs.select(F.col("doc_id").cast("long"), "text", rank.alias("rank")).join(borrowers, F.col("rank") == F.col("top"), "left")
    places = F.filter(F.array(place, "borrower"), lambda part: part.isNotNull())
    rows = rows.select("doc_id", "text", "rank", F.posexplode(places).alias("borrowed", "part"))
    order = ["part", "borrowed", F.desc("rank"), "text"]
    return rows.repartitionById(parts, "part").sortWithinPartitions(*order).select("doc_id", "text", "borrowed")


def _compare(known: np.ndarray) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, done = WordHashes(), None, False

        def printed(text: str) -> np.ndarray:
            return fingerprint(hashes.of(plain_words(text.encode())), known)

        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "borrowed"))):
                if done:
                    break
                text = text or ""
                own = printed(text)
                if held is not None:
                    id_, before, its = held
                    third = len(before) // 3
                    edited = before[: len(before) - third] + text[:third]
                    changed = printed(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((id_, len(before), digest, _hex(its), _hex(changed), likeness(its, changed), likeness(its, own)))
                held, done = (doc_id, text, own), borrowed > 0
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_COLUMNS)

    return compare


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _hex(value: np.ndarray) -> str:
    return value.astype(">u2").tobytes().hex()


def fingerprints_after_edit(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document, and how it holds when the last third of the text is replaced.

    The replacement is the start of the next document in descending order of id;
    the first follows the last. near_edited and near_next are the likeness to the
    edited text's fingerprint and to the next document's. Null texts are empty;
    rows that repeat an id follow each other in the order of their texts.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_order(docs).mapInArrow(_compare(lexicon(docs)), schema)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table; see ``fingerprints_after_edit``."""
    return fingerprints_after_edit(read_table(spark, source, "documents"))
