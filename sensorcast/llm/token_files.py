"""Writing a corpus as files of token ids, and reading them back.

Documents are range-partitioned by id, and each partition writes one file of
packed blocks (``packed_ids``) while it streams through its rows. After the blocks come:

    block starts (8 bytes each, and the end of the last), document ids (8), whether
    there is an id (1), ids of each document (8), then the numbers of blocks and of documents (8 each)

so a reader finds any document by the ends of those before it, and reads only its blocks.
Files appear under their name only when complete. A task that runs again writes the same file.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorcast.llm.packed_ids import BLOCK, decode_blocks, encode_blocks
from sensorcast.llm.stored import new_folder, store
from sensorcast.llm.words import CACHED_WORDS, slices, utf8
from sensorcast.session import read_table

VOCABULARY = "word_bpe_49k.json"
#: Ends each document.
END = 1
#: Ids that are packed or unpacked at once.
CHUNK = 1024 * BLOCK

_TAIL = "<QQ"


#: A word of letters with ASCII punctuation after it. The tokenizer always cuts between the two.
_PUNCTUATED = re.compile(rb"([a-z\x80-\xff]+)([!-/:-@\[-`{-~]+)")


class WordEncoder:
    """Encodes texts word by word, for tokenizers that ignore case, drop white space and never join words across it."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words. Words of letters go through the tokenizer many at a time."""
        texts = [w.decode() for w in words]
        letters = [t for t in texts if t.isalpha()]
        groups = [letters[i : i + 200] for i in range(0, len(letters), 200)]
        single = [t for t in texts if not t.isalpha()]
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            of = np.array(found.word_ids)
            if of[-1] + 1 != len(group):  # lower case cut some word in two
                single.extend(group)
                continue
            ids = np.array(found.ids, "<u4").tobytes()
            ends = (4 * np.append(np.flatnonzero(of[1:] != of[:-1]) + 1, len(of))).tolist()
            for word, start, end in zip(group, [0, *ends], ends):
                self.known[word.encode()] = ids[start:end]
        for word, found in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            self.known[word.encode()] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, without an end."""
        # Special tokens are told by their case, so texts that may hold one keep it.
        split = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        cut = {}
        for word in new:
            parts = _PUNCTUATED.fullmatch(word)
            if parts and (parts[1].isascii() or parts[1].decode()[-1].isalpha()):
                cut[word] = parts.groups()
        self._learn(list(new.difference(cut).union(*cut.values()).difference(self.known)))
        for word, (stem, tail) in cut.items():
            self.known[word] = self.known[stem] + self.known[tail]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of one tokenizer file, kept by the Python process."""
    return WordEncoder(path)


def _write(folder: str, tokenizer: str | None) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        part = TaskContext.get().partitionId()
        store_, base = fs.FileSystem.from_uri(folder)
        name, draft = f"{base}/{part:06d}.ids", f"{base}/{part:06d}-{uuid.uuid4().hex}.draft"
        out, starts, ids, has_id, lengths, waiting = None, [0], [], [], [], b""

        def flush(data: bytes) -> None:
            for block in encode_blocks(np.frombuffer(data, "<u4")):
                out.write(block)
                starts.append(starts[-1] + len(block))

        for batch in slices(batches, "text", 4 << 20):
            if out is None:
                out = store_.open_output_stream(draft)
            end = struct.pack("<I", END)
            found = [text + end for text in encoder.encode(utf8(batch.column("text")))]
            ids.extend(i or 0 for i in batch.column("doc_id").to_pylist())
            has_id.extend(i is not None for i in batch.column("doc_id").to_pylist())
            lengths.extend(len(f) // 4 for f in found)
            waiting += b"".join(found)
            whole = len(waiting) // (4 * BLOCK) * (4 * BLOCK)
            for at in range(0, whole, 4 * CHUNK):
                flush(waiting[at : min(whole, at + 4 * CHUNK)])
            waiting = waiting[whole:]
        if out is None:
            return
        flush(waiting)
        for values, kind in ((starts, "<u8"), (ids, "<i8"), (has_id, "u1"), (lengths, "<u8")):
            out.write(np.array(values, kind).tobytes())
        out.write(struct.pack(_TAIL, len(starts) - 1, len(ids)))
        out.close()
        store_.move(draft, name)
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{part:06d}.ids"], "n_docs": [len(ids)], "n_tokens": [sum(lengths)]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to new files in ``folder``, in ascending doc_id order over all files.

    Returns one row for each file: part, file, n_docs, n_tokens, start (ids in the files before it).
    A null text is empty; null ids come first, and rows that repeat an id stand side by side.
    ``folder`` is a path or URI that the driver and all executors share.
    """
    store_, base = fs.FileSystem.from_uri(folder)
    store_.create_dir(base, recursive=True)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    files = store(ordered.mapInArrow(_write(folder, tokenizer), "part long, file string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray, bool]]:
    """Stream through one file: doc_id, ids, and whether these end the document. Long ones come in several parts."""
    store_, name = fs.FileSystem.from_uri(path)
    with store_.open_input_file(name) as file:
        end = file.size() - struct.calcsize(_TAIL)
        n_blocks, n_docs = struct.unpack(_TAIL, file.read_at(file.size() - end, end))
        tail = 8 * (n_blocks + 1) + 17 * n_docs
        index = file.read_at(tail, end - tail)
        starts = np.frombuffer(index, "<u8", n_blocks + 1).astype(np.int64)
        ids = np.frombuffer(index, "<i8", n_docs, 8 * (n_blocks + 1))
        has_id = np.frombuffer(index, "u1", n_docs, 8 * (n_blocks + 1 + n_docs))
        ends = np.frombuffer(index, "<u8", n_docs, 8 * (n_blocks + 1) + 9 * n_docs).astype(np.int64).cumsum()
        doc = at = 0
        for first in range(0, n_blocks, CHUNK // BLOCK):
            last = min(n_blocks, first + CHUNK // BLOCK)
            data = file.read_at(int(starts[last] - starts[first]), int(starts[first]))
            chunk = decode_blocks(data, starts[first:last] - starts[first]).ravel()
            begin, stop = first * BLOCK, last * BLOCK
            while doc < n_docs and at < stop:
                upto = min(int(ends[doc]), stop)
                yield int(ids[doc]) if has_id[doc] else None, chunk[at - begin : upto - begin], upto == ends[doc]
                doc += upto == ends[doc]
                at = upto


def _read(folder: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows, n, crc = [], 0, 0
                for doc_id, ids, ended in read_documents(f"{folder}/{file}"):
                    n, crc = n + len(ids), zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    if ended:
                        rows.append((doc_id, start, n, crc))
                        start, n, crc = start + n, 0, 0
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def token_file_index(files: DataFrame, folder: str) -> DataFrame:
    """What the files hold, read from them: doc_id, start, n_tokens, ids_crc32 for each document."""
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "part").mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and report on each document from those files.

    start counts the ids of all documents before it, n_tokens those of the document
    with its end, and ids_crc32 is a checksum of them as little-endian 32-bit integers.
    """
    folder = new_folder(spark, "tokens")
    return token_file_index(write_token_files(read_table(spark, source, "documents"), folder), folder)
