"""Encoding through distinct words equals the tokenizer on whole texts, and so does decoding."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorcast.llm import word_pieces
from sensorcast.llm.word_pieces import decode_texts, encode_texts, encoded_documents


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.VOCABULARY))
    found.no_truncation()
    found.no_padding()
    return found


def _check(rows, texts, tokenizer):
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in rows) == [
        (i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(wanted)
    ]


def test_odd_texts(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(word_pieces, "PART_BYTES", 1 << 16)
    rng = random.Random(4)
    # Texts made up for the test: special tokens, their look-alikes, rare characters and white space.
    odd = [None, "", " \n\t", " ", "a b　c", "<|endoftext|>x<|ENDOFTEXT|>", "Don't İstanbul ΣΑΣ ǅ", "é ́", "\x00 \x1c\x85 a", "日本語テキスト🙂", "ab" * 40_000]
    letters = "abcXYZéß<|>'0189-_ \n"
    texts = [*odd, *("".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)), " ".join(map(str, range(150_000))), *["same words"] * 5]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, part int")
    found = encode_texts(docs.repartition(3), decode=True)
    _check(found.collect(), texts, tokenizer)
    again = {r.doc_id: r.decoded for r in decode_texts(found).collect()}
    assert again == {r.doc_id: r.decoded for r in found.collect()}


def test_many_blocks_in_a_task(spark, tokenizer):
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(rng.randrange(100))) for _ in range(300)]
    # Batches are cut at 4 MB, so long texts bring several of them to one task.
    texts += [" ".join(str(rng.randrange(10**6)) for _ in range(400_000)) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    _check(encode_texts(docs, decode=True, distinct=1000).collect(), texts, tokenizer)


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.ids)) for r in encode_texts(docs).collect()) == [("1", 8), ("1", 8), ("None", 4)]
    assert encode_texts(docs.limit(0), decode=True).count() == 0


def test_whole_table(spark, data_root, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = encoded_documents(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]
