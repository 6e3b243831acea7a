"""Counting the tokens of a unigram tokenizer without building them.

Each word is segmented by the Viterbi rule: of all ways to cut it into pieces of
the vocabulary, the one with the highest sum of piece scores. An Aho-Corasick
automaton lists the pieces that end at each place, the longest first, and only
the best score and the number of pieces are carried. Ties keep the piece that
starts first, and unknown characters in a row count as one piece, as the
``Unigram`` model of the tokenizers library does behind ``WhitespaceSplit`` and
``Metaspace``.
"""

from __future__ import annotations

import math
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.words import HASHED_WORDS, slices
from sensorcast.session import read_table

MARK = "▁"
#: How far an unknown character scores below the lowest piece.
UNKNOWN = 10.0
VOCABULARY = "piece_bpe_32k.model"
#: Python's split also cuts at these four, which are no white space in Unicode.
_CONTROL = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def unigram_vocabulary(model: str) -> list[tuple[str, float]]:
    """The plain pieces of a sentencepiece model, scored by the logarithm of a Zipf share of their rank."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = [
        pieces.id_to_piece(i)
        for i in range(pieces.get_piece_size())
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(plain, 1)]


class PieceCounter:
    """Number of pieces and score of the best segmentation of a text."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN
        self.singles = {piece for piece, _ in vocabulary if len(piece) == 1}
        # Punctuation that no piece joins to a letter before it is counted apart from its word.
        joined = {b for piece, _ in vocabulary for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.apart = "".join(c for c in string.punctuation if c in self.singles and c not in joined)
        self.known: dict[str, tuple[int, float]] = {}

    def marked(self, word: str) -> tuple[int, float]:
        """Best segmentation of a word."""
        n = len(word)
        if self.singles.issuperset(word):
            totals, counts = [0.0] + [-math.inf] * n, [0] * (n + 1)
            for end, (length, score) in self.pieces.iter(word):
                total = totals[end + 1 - length] + score
                if total > totals[end + 1]:
                    totals[end + 1], counts[end + 1] = total, counts[end + 1 - length] + 1
            return counts[n], totals[n]
        best, count, unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        ends: dict[int, list[tuple[int, float]]] = {}
        for end, piece in self.pieces.iter(word):
            ends.setdefault(end + 1, []).append(piece)
        for end in range(1, n + 1):
            single = False
            for length, score in ends.get(end, ()):
                total = score + best[end - length]
                if best[end] is None or total > best[end]:
                    best[end], count[end] = total, count[end - length] + 1
                single |= length == 1
            if not single:
                total = self.unknown + best[end - 1]
                if best[end] is None or total > best[end]:
                    best[end], unknown[end] = total, True
                    count[end] = count[end - 1] + (not unknown[end - 1])
        return count[n], best[n]

    def word(self, word: str) -> tuple[int, float]:
        if word not in self.known:
            if len(self.known) >= HASHED_WORDS:
                self.known.clear()
            stem = word.rstrip(self.apart)
            if stem != word and stem[-1:].isalpha():
                parts = [self.word(stem), self.marked(word[len(stem) :])]
            else:
                parts = list(map(self.marked, re.findall(f"{MARK}[^{MARK}]*", word if word[0] == MARK else MARK + word)))
            self.known[word] = sum(p[0] for p in parts), sum(p[1] for p in parts)
        return self.known[word]

    def text(self, text: str | None) -> tuple[int, float]:
        """Tokens and score of a whole text; none and 0 for a null or empty one."""
        if not text:
            return 0, 0.0
        words = text.split() if not _CONTROL.search(text) else [w for w in _WHITE.split(text) if w]
        known = self.known
        found = [known.get(w) or self.word(w) for w in words]
        return sum(f[0] for f in found), math.fsum(f[1] for f in found)


@lru_cache(maxsize=2)
def piece_counter(model: str) -> PieceCounter:
    """The counter of one vocabulary file, kept by the Python process."""
    return PieceCounter(unigram_vocabulary(model))


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A file of the folder that TOKENIZER_DIR names on each machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _count(model: str | None) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model or vocabulary_path())
        for batch in slices(batches, "text"):
            found = [counter.text(t) for t in batch.column("text").to_pylist()]
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.float64())],
                names=[*others, "n_tokens", "score"],
            )
        # The process and its counter outlive the task; the words it met need not.
        counter.known.clear()

    return count


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with n_tokens and score (natural logarithm) of each whole text in place of the text.

    ``model`` is a sentencepiece file that every machine has; by default the one in TOKENIZER_DIR.
    Columns of ``docs`` that have one of these two names are replaced.
    """
    rows = docs.drop("n_tokens", "score")
    schema = rows.drop("text").select("*", F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_count(model), schema)


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Unigram token counts of the whole ``documents`` table; see ``count_tokens``."""
    return count_tokens(read_table(spark, source, "documents").select("doc_id", "text"))
