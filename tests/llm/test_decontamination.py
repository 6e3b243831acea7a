"""Benchmark windows against a search over every place of every document."""

from __future__ import annotations

import hashlib
import random
import re

from sensorcast.llm.decontamination import benchmark_contamination, without_benchmark


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    doc, hit, found = words(text), set(), set()
    for item, content in items:
        own = words(content)
        n = min(10, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            for i in range(len(doc) - n + 1):
                if doc[i : i + n] == own[k : k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    """Random texts with planted stretches of items, long and short, in another case and punctuation."""
    rng = random.Random(3)
    pool = ["Ärger", "día", "école"] + [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(pool, k=k))) for i, k in enumerate((10, 11, 14, 25, 40, 9, 7, 4, 3))]
    items += [(20, None), (21, "?!"), (22, items[3][1]), (23, "Rareword")]
    docs: list[str | None] = [None, "", "...", "rareword", "nothing here", "É école"]
    for _ in range(60):
        own = rng.choice(items[:9])[1].split()
        a = rng.randrange(len(own))
        part = own[a : a + rng.randrange(1, 30)] if rng.random() < 0.6 else own
        docs.append(", ".join(w.upper() if w.isascii() else w for w in rng.choices(pool, k=rng.randrange(12)) + part + rng.choices(pool, k=rng.randrange(12))))
    return list(enumerate(docs)), items


def test_hits_equal_brute_force(spark, tmp_path):
    docs, items = made_up_tables()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in benchmark_contamination(spark, str(tmp_path)).collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        n_words, n_hit, found = brute_force(text, items)
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (n_words, n_hit, len(found)), text
        assert got[i].items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert got[i].contaminated == (n_hit > 0)


def test_contaminated_documents_go(spark):
    item = " ".join(f"q{i}" for i in range(12))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"x {item}", "a"), (1, f"x {item}", "b"), (2, item[:20], "c"), (None, item, "d"), (None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    out = without_benchmark(docs, items)
    assert out.columns == docs.columns
    assert sorted(r["_key"] for r in out.collect()) == ["c", "e"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert without_benchmark(docs, none).count() == 1
    assert without_benchmark(docs.limit(0), none).count() == 0
