"""Splitting texts into words and hashing them, shared by the text operators.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes only A-Z and
``bytes.split`` cuts only at the six ASCII white-space characters, which is the
word rule of these operators. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Words kept in one task's table before it starts anew; bounds memory, never results.
CACHED_WORDS = 1_000_000
#: The same for tables whose values are cheap to compute again.
HASHED_WORDS = 300_000

#: Maps A-Z to a-z and every other ASCII character that is no letter or digit to a space.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between white space; punctuation stays on its word."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(PLAIN).split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered between texts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HASHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The texts of an Arrow string column as bytes, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` or a single row."""
    for batch in batches:
        if batch.num_rows <= 1 or batch.column(column).nbytes <= limit:
            if batch.num_rows:
                yield batch
            continue
        half = batch.num_rows // 2
        yield from slices([batch.slice(0, half), batch.slice(half)], column, limit)
