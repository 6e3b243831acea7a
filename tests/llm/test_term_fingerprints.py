"""Term fingerprints: edited texts in order, equal texts, and how well edits are told from other documents."""

from __future__ import annotations

import hashlib
import random

import pytest

from sensorcast.llm.term_fingerprints import document_fingerprints, fingerprints_after_edit


@pytest.mark.parametrize("n", [1, 2, 60])
def test_edited_texts_follow_descending_ids(spark, n):
    rng = random.Random(n)
    texts = [rng.choice([None, "", "é🙂" * rng.randrange(9), " ".join(rng.choices("abcdefgh", k=rng.randrange(40)))]) for _ in range(n)]
    docs = spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in fingerprints_after_edit(docs).collect()}
    assert len(got) == n
    by_text: dict[str, set] = {}
    for i, text in enumerate(texts):
        own, following, row = text or "", texts[i - 1] or "", got[7 * i]
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        by_text.setdefault(own, set()).add(row.fingerprint)
        by_text.setdefault(edited, set()).add(row.edited_fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_edits_are_nearer_than_other_documents(spark, data_root):
    rows = document_fingerprints(spark, f"{data_root}/sf0.01").toPandas()
    long = rows[(rows.n_chars > 300) & (rows.near_next < 1)]
    assert (long.near_edited > long.near_next).mean() > 0.9
    assert long.near_next.mean() < 0.15


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    assert fingerprints_after_edit(docs).count() == 4
    assert fingerprints_after_edit(docs.limit(0)).count() == 0


def test_many_partitions(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('word', id % 7) as text")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1200)
    try:
        rows = fingerprints_after_edit(docs).where("doc_id % 1000 = 0").select("doc_id", "edited_sha256").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    edited = {k * 1000: f"word{k * 1000 % 7}"[:4] + f"word{(k * 1000 - 1) % 7}"[:1] for k in range(9)}
    assert {r.doc_id: r.edited_sha256 for r in rows} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in edited.items()}
