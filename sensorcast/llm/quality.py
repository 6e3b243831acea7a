"""Document quality by a generalised additive model with pairwise interactions.

The model is a set of lookup tables: one for each feature and one for each chosen
pair of features. Boosting visits the features in turn, and each visit adds a
shallow tree on that feature alone to its table. A score is the sum of one entry
of each table, so scoring is a few vectorised look-ups.

Features describe the whole text only: character classes, word and line
repetition, and how well it compresses. Ids, sources, languages and labels are no
inputs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.stored import free_name
from sensorcast.llm.words import slices, utf8
from sensorcast.session import read_table

#: Labelled rows that a fit takes at most.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
BINS = 32
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 150
RATE = 0.15

FEATURES = (
    "log_bytes log_words word_length longest_word upper lower digit punctuation symbol non_ascii odd_ends "
    "distinct_words top_word short_words lines distinct_lines compression"
).split()

_CLASSES = np.zeros((256, 6))
for _b in range(256):
    _c = chr(_b)
    _kind = 5 if _b >= 128 else 0 if _c.isupper() else 1 if _c.islower() else 2 if _c.isdigit() else 3 if _c in ".,;:'\"!?-()" else 4
    if not (_b < 128 and _c.isspace()):
        _CLASSES[_b, _kind] = 1
_ODD_END = np.array([not (b >= 128 or chr(b).isalnum() or chr(b) in ".,;:?\"')") for b in range(256)])


def text_features(text: bytes | None) -> list[float]:
    """The values of ``FEATURES``; all are 0 for a null, empty or blank text."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    shown = classes.sum()
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x]
    ends = np.bincount(np.fromiter((w[-1] for w in words), np.uint8, n), minlength=256) @ _ODD_END
    return [
        np.log1p(size),
        np.log1p(n),
        shown / n,
        np.log1p(max(map(len, counts))),
        *(classes / shown),
        ends / n,
        len(counts) / n**0.9,
        max(counts.values()) / n,
        sum(c for w, c in counts.items() if len(w) <= 3) / n,
        len(lines) / n,
        len(set(lines)) / max(1, len(lines)),
        len(zlib.compress(text, 1)) / (size + 32),
    ]


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its table, the tables of pairs, and the intercept."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    intercept: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, f], "right") for f, e in enumerate(self.edges)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self.bins(features)
        total = self.intercept + self.tables[np.arange(len(self.edges)), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return _logistic(total)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """The best place to cut a row of bins in two, and what it gains."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    best = int(gain.argmax())
    return best + 1, float(gain[best])


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Steps of a tree with three leaves over the bins of one feature."""
    first, _ = _split(g, h)
    sides = [slice(0, first), slice(first, len(g))]
    cuts = [(s, *_split(g[s], h[s])) if s.stop - s.start > 1 else (s, 0, -1.0) for s in sides]
    side, cut, gain = max(cuts, key=lambda c: c[2])
    bounds = sorted({0, first, len(g), *([side.start + cut] if gain > 0 else [])})
    step = np.empty(len(g))
    for a, b in zip(bounds, bounds[1:]):
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return step


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps of a tree that cuts one feature, then the other on each side, and what it gains."""
    first, _ = _split(g.sum(1), h.sum(1))
    step, gain = np.empty_like(g), -_gain(g.sum(), h.sum())
    for rows in (slice(0, first), slice(first, len(g))):
        cut, _ = _split(g[rows].sum(0), h[rows].sum(0))
        for columns in (slice(0, cut), slice(cut, g.shape[1])):
            a, b = g[rows, columns].sum(), h[rows, columns].sum()
            step[rows, columns] = a / (b + 1)
            gain += _gain(a, b)
    return step, float(gain)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of single features, then those of the pairs that explain most of the rest.

    Without rows the model gives 0.5 to every text; with one label only, nearly that label.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = features.shape[1]
    edges = [np.unique(np.quantile(features[:, f], np.arange(1, BINS) / BINS)) if len(labels) else np.zeros(0) for f in range(width)]
    model = AdditiveModel(edges, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.intercept)

    def sums(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = _logistic(total)
        return np.bincount(codes, labels - p, size), np.bincount(codes, p * (1 - p), size)

    for _ in range(ROUNDS):
        for f in range(width):
            step = RATE * _tree(*sums(bins[:, f], BINS))
            model.tables[f] += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS
    shape = (PAIR_BINS, PAIR_BINS)
    codes = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a in range(width) for b in range(a)}

    def quadrants(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        g, h = sums(codes[pair], PAIR_BINS**2)
        return _quadrants(g.reshape(shape), h.reshape(shape))

    model.pairs = sorted(codes, key=lambda pair: -quadrants(pair)[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), *shape))
    for _ in range(ROUNDS // 3):
        for k, pair in enumerate(model.pairs):
            step = RATE * quadrants(pair)[0]
            model.pair_tables[k] += step
            total += step.ravel()[codes[pair]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        values = [text_features(t) for t in utf8(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(values, pa.list_(pa.float64()))], names=["label", "features"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most about ``rows`` labelled documents, chosen by a hash of their id.

    Only ids whose crc32 leaves a remainder other than 0 when divided by 5 are
    learnt from; the rest stay for measuring. Null labels are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").where(~_held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.max("quality").cast("double").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by ``rows``, so a broadcast is safe at any size of the corpus.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), F.expr("doc_id = _id"))
    found = texts.select("label", "text").mapInArrow(_features, "label double, features array<double>").toPandas()
    found = found.assign(order=found["features"].map(tuple)).sort_values(["order", "label"])
    values = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(values, found["label"].to_numpy())


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _score(model: AdditiveModel, score: str) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.array([text_features(t) for t in utf8(batch.column("text"))], float)
            yield batch.append_column(score, pa.array(model.score(values)))

    return scan


def score_quality(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in column ``name``; null and empty texts get one too."""
    schema = docs.select("*", F.lit(0.0).alias(name)).schema
    return docs.mapInArrow(_score(model, name), schema)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of each document of ``documents``, learnt from ``labels``: doc_id, held_out, score, predicted."""
    docs = read_table(spark, source, "documents")
    scored = score_quality(docs.select("doc_id", "text"), train(docs, read_table(spark, source, "labels")))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below ``THRESHOLD``; all columns stay."""
    name = free_name(docs, "_score")
    return score_quality(docs, train(docs, labels), name).where(F.col(name) >= THRESHOLD).drop(name)
