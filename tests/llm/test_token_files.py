"""Token files: round trips of packed blocks, and equality with encoding whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorcast.llm.packed_ids import BLOCK, decode_blocks, encode_blocks
from sensorcast.llm.token_files import VOCABULARY, read_documents, token_file_index, write_token_files


@pytest.mark.parametrize("high", [1, 2, 50_000, 1 << 20, 1 << 32])
def test_blocks_round_trip(high):
    rng = np.random.default_rng(high % 1000)
    for n in (0, 1, BLOCK - 1, BLOCK, 5 * BLOCK + 7):
        ids = np.where(rng.random(n) < 0.03, rng.integers(0, high, n), rng.integers(0, min(high, 300), n)).astype(np.uint32)
        blocks = encode_blocks(ids)
        starts = np.cumsum([0, *map(len, blocks)])
        assert np.array_equal(decode_blocks(b"".join(blocks), starts[:-1]).ravel()[:n], ids)
    if high == 1 << 20:
        assert len(b"".join(blocks)) < 2 * n  # exceptions keep the width small


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", " \n", "Don't STOP, it's 100%!", "<|endoftext|> a<|startoftext|>b", "é ́x ΑΣ ΣΑΣ. \x1c\x85 z", "word " * 3000]
    texts += ["".join(rng.choices("abC déß🙂́'1,.\n\t ", k=rng.randrange(80))) for _ in range(300)]
    rows = [(None, "no id"), *((3 * i, t) for i, t in enumerate(texts)), (6, "again")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = f"file://{tmp_path}/ids"
    files = write_token_files(docs, folder)
    got = token_file_index(files, folder).orderBy("start").collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    start = 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    names = [r.file for r in files.orderBy("part").collect()]
    assert sorted(os.listdir(tmp_path / "ids")) == names
    assert sum(ended for n in names for _, _, ended in read_documents(f"{folder}/{n}")) == len(rows)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_files(docs, f"{tmp_path}/none")
    assert token_file_index(files, f"{tmp_path}/none").count() == 0
