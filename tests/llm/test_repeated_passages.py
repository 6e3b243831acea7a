"""Repeated passages against a brute-force search over every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from sensorcast.llm.repeated_passages import repeated_passages, repeated_runs, without_repeats

SPAN = 256


def brute_force(texts: list[str | None], span: int) -> list[list[int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    out = []
    for d in data:
        hit = bytearray(len(d))
        for i in range(len(d) - span + 1):
            if seen[d[i : i + span]] > 1:
                hit[i : i + span] = b"\1" * span
        edges = [i for i in range(len(d) + 1) if (i and hit[i - 1]) != (i < len(d) and hit[i])]
        out.append(edges)
    return out


def made_up_texts() -> list[str | None]:
    """Random words with planted repeats, some a byte longer or shorter than the span."""
    rng = random.Random(5)

    def words(n: int) -> str:
        return "".join(rng.choice("abcdefghij é") for _ in range(n))

    passage, copy = words(700), words(900)
    texts: list[str | None] = [None, "", "short", words(255), copy, copy, copy[:500] + "X" + copy[501:]]
    for length in (SPAN - 1, SPAN, SPAN + 1, 300, 420, 700):
        for _ in range(3):
            at = rng.randrange(700 - length + 1)
            texts.append(words(rng.randrange(200)) + passage[at : at + length] + words(rng.randrange(200)))
    texts += ["ab" * 400, "na " * 300, words(300) * 2]
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.runs for r in repeated_runs(docs, SPAN).collect()}
    assert [found.get(i, []) for i in range(len(texts))] == brute_force(texts, SPAN)


def test_report_equals_brute_force_on_documents(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeated_passages(spark, str(tmp_path)).collect()}
    for i, (text, runs) in enumerate(zip(texts, brute_force(texts, 400))):
        data = (text or "").encode()
        kept = b"".join(data[a:b] for a, b in zip([0, *runs][::2], [*runs, len(data)][::2]))
        assert got[i].n_bytes == len(data) and got[i].n_removed == len(data) - len(kept)
        assert got[i].n_spans == len(runs) // 2
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_cut_keeps_rows_columns_and_repeated_ids(spark):
    text = "".join(random.Random(1).choice("abcdefg ") for _ in range(600))
    rows = [(1, text, "a", 600), (1, text, "b", 600), (None, text[:300], "c", 300), (2, None, "d", None), (3, "kept", "e", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _runs string, n_chars long")
    out = without_repeats(docs, SPAN)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "", "a", 0), (1, "", "b", 0), (None, "", "c", 0), (2, None, "d", None), (3, "kept", "e", 4)], key=str
    )


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_runs(docs, SPAN).count() == 0
    assert without_repeats(docs, SPAN).count() == 0
