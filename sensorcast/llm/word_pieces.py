"""Byte-pair encoding and decoding of a corpus through a table of its distinct words.

The tokenizer never joins pieces across white space, so a text's ids are those of
its words in order. Each distinct word of the corpus is encoded once:

1. Each task splits its documents into words and gives the distinct ones of a
   block of documents numbers. It keeps a document as the numbers of its words.
2. A block's words are dealt to parts by a hash, so all copies of a word meet in
   one part. That part encodes it once and answers each block in the order of its words.
3. The answers join the documents of their block by position.

Ids are decoded by joining them with the tokenizer's table of pieces. Its size is
that of the vocabulary, whatever the corpus, so every task holds it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.stored import store
from sensorcast.llm.token_files import VOCABULARY, WordEncoder, word_encoder
from sensorcast.llm.words import slices, utf8
from sensorcast.session import read_table

#: A block ends after so many distinct words, or words in all; this bounds the memory of a task.
BLOCK_DISTINCT = 400_000
BLOCK_WORDS = 8_000_000
#: Bytes of text for which there is one part of the word table.
PART_BYTES = 16 << 20
#: The most frequent words of a block get the least numbers, which compress well.
COMMON = 4096

#: Rows of documents come after all answers for their block.
_LAST = 2**62
_ROW = "block long, part long, words binary, doc_id array<long>, n_words array<long>, numbers binary, common binary"
_NAMES = ["block", "part", "words", "doc_id", "n_words", "numbers", "common"]


def _packed(values: np.ndarray, width: int = 1) -> bytes:
    """32-bit integers, compressed with the lowest ``width`` bytes of all first."""
    return zstandard.compress(values.astype("<u4").view(f"<u{width}").reshape(-1, 4 // width).T.tobytes(), 3)


def _unpacked(data: bytes, width: int = 1) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), f"<u{width}").reshape(4 // width, -1).T).view("<u4").ravel()


class _Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


def _number_words(parts: int, distinct: int) -> Callable:
    """Rows for the distinct words of each block, one for each part, and rows for its documents."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, places, held, n_words = TaskContext.get().partitionId() << 32, _Places(), [], 0

        def done() -> Iterator[pa.RecordBatch]:
            words = sorted(places)
            part = np.fromiter((xxhash.xxh3_64_intdigest(w) % parts for w in words), np.int64, len(words))
            order = np.argsort(part, kind="stable")
            at = np.empty(len(words), np.int64)
            at[np.fromiter(map(places.get, words), np.int64, len(words))[order]] = np.arange(len(words))
            times = np.bincount(np.concatenate([seen for _, _, seen in held]), minlength=len(words))
            common = np.argsort(-times, kind="stable")[:COMMON]
            number = at + COMMON
            number[common] = np.arange(len(common))
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(words)]):
                own = zstandard.compress(b"\n".join(words[k] for k in order[start:end]), 6)
                yield _row(block, int(part[order[start]]), own)
            for ids, n, seen in held:
                yield _row(block, _LAST, None, ids, n, _packed(number[seen]), _packed(at[common]))

        for batch in slices(batches, "text", 4 << 20):
            # Special tokens are told by their case, so texts that may hold one keep it.
            split = [(t if b"<|" in t else t.lower()).split() if t else [] for t in utf8(batch.column("text"))]
            n = [len(words) for words in split]
            at = np.fromiter((places[w] for words in split for w in words), np.uint32, sum(n))
            held.append((batch.column("doc_id").to_pylist(), n, at))
            n_words += len(at)
            if len(places) > distinct or n_words > BLOCK_WORDS:
                yield from done()
                block, places, held, n_words = block + 1, _Places(), [], 0
        if held:
            yield from done()

    return blocks


_KINDS = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())


def _row(*values) -> pa.RecordBatch:
    values = (*values, *[None] * (len(_KINDS) - len(values)))
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, _KINDS)], names=_NAMES)


def _encoder(tokenizer: str | None) -> WordEncoder:
    return word_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _encode_words(tokenizer: str | None) -> Callable:
    """Encode the words of a partition sorted by part. The encoder remembers a word, so its copies cost nothing."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for block, part, words in zip(*(batch.column(c).to_pylist() for c in _NAMES[:3])):
                found = encoder.encode(zstandard.decompress(words).split(b"\n"))
                n = _packed(np.fromiter(map(len, found), np.uint32, len(found)) // 4)
                ids = _packed(np.frombuffer(b"".join(found), "<u4"), 2)
                yield pa.RecordBatch.from_pydict({"block": [block], "part": [part], "n": [n], "ids": [ids]})

    return encode


def _pieces(encoder: WordEncoder) -> pa.Array:
    """The piece of each id."""
    if encoder.tokenizer.decoder is not None:
        raise ValueError("this tokenizer changes pieces when it decodes; only those that put spaces between them are supported")
    return pa.array(list(map(encoder.tokenizer.id_to_token, range(encoder.tokenizer.get_vocab_size()))), pa.string())


def _text(pieces: pa.Array, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Join ids with their pieces, and the pieces of each document with each other."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(pa.array(ids))), " ")


def _join_words(tokenizer: str | None, decode: bool) -> Callable:
    """Put the ids of words in the places of a partition sorted by block and part."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(_encoder(tokenizer)) if decode else None
        now, answers, n, start, flat = None, [], None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block, part, *row = (batch.column(c)[i].as_py() for c in ("block", "part", "n", "ids", "doc_id", "n_words", "numbers", "common"))
                if block != now:
                    now, answers, n = block, [], None
                if part < _LAST:
                    answers.append((_unpacked(row[0]), _unpacked(row[1], 2)))
                    continue
                if n is None:
                    n, flat = (np.concatenate([a[k] for a in answers] or [np.zeros(0, np.uint32)]) for k in (0, 1))
                    n, answers = n.astype(np.int64), []
                    start = np.cumsum(n) - n
                # Where each number's answer lies.
                places = _unpacked(row[4]).astype(np.int64) - COMMON
                places[places < 0] = _unpacked(row[5])[places[places < 0] + COMMON]
                size = n[places]
                before = np.concatenate([[0], np.cumsum(size)])
                ids = flat[np.repeat(start[places] - before[:-1], size) + np.arange(before[-1])]
                ends = before[np.concatenate([[0], np.cumsum(row[3])]).astype(np.int64)]
                offsets = pa.py_buffer((4 * ends).astype(np.int32).tobytes())
                columns = [pa.array(row[2], pa.int64()), pa.Array.from_buffers(pa.binary(), len(row[2]), [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])]
                if decode:
                    columns.append(_text(pieces, ids, ends))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][: len(columns)])

    return join


def encode_texts(docs: DataFrame, tokenizer: str | None = None, decode: bool = False, distinct: int = BLOCK_DISTINCT) -> DataFrame:
    """The ids of each text of ``docs`` (doc_id, text): doc_id, ids (little-endian 32-bit integers).

    ``tokenizer`` is the path of a tokenizer file, by default ``VOCABULARY`` in
    ``TOKENIZER_DIR``. With ``decode`` a column ``decoded`` has the text that these
    ids stand for. ``distinct`` bounds the words whose ids a task holds. Null and empty texts have no ids and decode to an empty text.
    Every row gives one row, whether its id repeats or is null.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    blocks = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_number_words(parts, distinct), _ROW), "word-numbers")
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = blocks.where(F.col("part") < _LAST).select("block", "part", "words")
    words = words.repartition(max(1, min(parts, 8 * shuffled)), "part").sortWithinPartitions("part")
    answers = words.mapInArrow(_encode_words(tokenizer), "block long, part long, n binary, ids binary")
    texts = blocks.where(F.col("part") == _LAST).drop("words")
    both = answers.unionByName(texts, allowMissingColumns=True).repartition(shuffled, "block").sortWithinPartitions("block", "part")
    return both.mapInArrow(_join_words(tokenizer, decode), "doc_id long, ids binary" + (", decoded string" if decode else ""))


def decode_texts(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The text that the ``ids`` of each row stand for, as ``decoded``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(_encoder(tokenizer))
        for batch in slices(batches, "ids", 4 << 20):
            ids = [i or b"" for i in batch.column("ids").to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _text(pieces, np.frombuffer(b"".join(ids), "<u4"), ends)], names=["doc_id", "decoded"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, decoded string")


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Encode the whole ``documents`` table and decode it again: n_tokens, and digests of the ids and of the decoded text."""
    found = encode_texts(read_table(spark, source, "documents"), decode=True)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
