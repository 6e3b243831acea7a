"""Packing: whole coverage, no conflicts, and the same choices as a search over all open sequences."""

from __future__ import annotations

import random
from collections import defaultdict

from sensorcast.llm.packing import pack, pack_copies_apart, pack_documents
from sensorcast.llm.unigram_counts import count_tokens


def plain_best_fit(lengths: list[int], sources: list, clusters: list, length: int) -> list[tuple[int, int]]:
    """Room that each rest finds: the least that is enough without a conflict."""
    open_: list[list] = []
    choices = []
    for tokens, row in sorted(((n % length, i) for i, n in enumerate(lengths) if n % length), key=lambda r: (-r[0], r[1])):
        fits = [
            b for b in open_
            if b[0] >= tokens and (sources[row] is None or sources[row] not in b[1]) and (clusters[row] is None or clusters[row] not in b[2])
        ]
        best = min(fits, key=lambda b: (b[0], b[3]), default=None)
        if best is None:
            open_.append(best := [length, set(), set(), len(open_)])
        choices.append((row, length - best[0]))
        best[0] -= tokens
        best[1].add(sources[row])
        best[2].add(clusters[row])
    return choices


def test_choices_equal_plain_search():
    rng = random.Random(8)
    for _ in range(60):
        n = rng.randrange(60)
        lengths = [rng.choice([rng.randrange(1, 260), 100, 200, 50]) for _ in range(n)]
        sources = [rng.choice([None, "a", "a", "b", "c", "d"]) for _ in range(n)]
        clusters = [rng.choice([None, 1, 1, 2, i + 10]) for i in range(n)]
        pieces = pack(lengths, sources, clusters, 100)
        assert [(p.row, p.offset) for p in pieces if p.n_tokens < 100] == plain_best_fit(lengths, sources, clusters, 100)


def test_every_token_is_placed_once_without_conflict(spark):
    rng = random.Random(3)
    texts = [None, ""] + [" ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.choice([3, 40, 400]))) for _ in range(150)]
    rows = [(i, t, rng.choice([None, "hot", "hot", "s1", "s2"]), "x") for i, t in enumerate(texts + texts[2:20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string")
    pieces = pack_documents(docs, 256).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_sequence[p.shard, p.sequence].append(p)
        by_doc[p.doc_id].append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for parts in by_doc.values():
        parts.sort(key=lambda p: p.first_token)
        assert [p.first_token for p in parts] == [sum(q.n_tokens for q in parts[:k]) for k in range(len(parts))]
    source, text = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    for inside in by_sequence.values():
        inside.sort(key=lambda p: p.offset)
        assert [p.offset for p in inside] == [sum(q.n_tokens for q in inside[:k]) for k in range(len(inside))]
        assert sum(p.n_tokens for p in inside) <= 256
        named = [source[p.doc_id] for p in inside if source[p.doc_id] is not None]
        assert len(named) == len(set(named)) and len({text[p.doc_id] for p in inside}) == len(inside)


def test_near_copies_lie_in_different_sequences(spark):
    words = [f"t{i}" for i in range(60)]
    texts = [" ".join([*words[:k], f"new{k}", *words[k:]]) for k in (0, 1, 59, 60)] + ["", "", "other", "more"]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)] + [(None, texts[0], "n")], "doc_id long, text string, source string")
    pieces = pack_copies_apart(docs).collect()
    held = defaultdict(list)
    for p in pieces:
        held[p.shard, p.sequence].append(p.doc_id)
    assert len(pieces) == len(texts) + 1 and len(held) == 5
    assert all(len({0, 1, 2, 3, None} & {*ids}) <= 1 and not {4, 5} <= {*ids} for ids in held.values())


def test_token_counts_equal_those_of_whole_texts(spark):
    rng = random.Random(9)
    texts = ["a\x1cb c\x85d e", "İstanbul  ÉCOLE", "x" * 50_000, " ".join(str(rng.randrange(10**7)) for _ in range(200_000)), None]
    texts += ["".join(rng.choices("abcZ .,'\u3000é日\n", k=50)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r.n_tokens + 1 for r in count_tokens(docs).collect()}
    packed = defaultdict(int)
    for p in pack_copies_apart(docs).collect():
        packed[p.doc_id] += p.n_tokens
    assert packed == whole


def test_no_source_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert pack_documents(docs).count() == 2
    assert pack_documents(docs.limit(0)).count() == 0
