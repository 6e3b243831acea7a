"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from sensorcast.llm import near_duplicates
from sensorcast.llm.components import components
from sensorcast.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows: list[tuple], percent: int) -> dict[int, int]:
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {i: find(i) for i in sets}


def made_up_copies() -> list[tuple]:
    """Groups of random texts whose members differ in more or fewer words, and texts that quote one passage."""
    rng = random.Random(11)
    words = ["w%d" % i for i in range(4000)]
    texts: list[str | None] = [None, "", "  \n ", "one two", "One  TWO", "one two three", "a b c d e", "a b c d e f"]
    for size in (12, 40, 150, 400):
        for _ in range(5):
            base = rng.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 4, 6, 8, 12):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy))
    passage = rng.choices(words, k=60)
    texts += [" ".join(rng.choices(words, k=20) + passage + rng.choices(words, k=20)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [85, 80])
@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_groups_equal_all_pairs(spark, monkeypatch, block, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_copies()
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(rows, percent)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(3, text, "x"), (1, text.upper(), "y"), (2, "other words", "z"), (None, text, "n"), (None, None, "m"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone string")
    out = without_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted(r["_gone"] for r in out.collect()) == ["e", "m", "n", "y", "z"]


def test_copies_with_a_similarity_of_four_fifths_go_by_default(spark):
    words = [f"t{i}" for i in range(49)]
    # One changed word in the middle leaves 40 of 50 different shingles in common.
    rows = [(1, " ".join(words)), (2, " ".join([*words[:24], "new", *words[25:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in without_near_duplicates(docs).collect()] == [1]
    assert without_near_duplicates(docs, 85).count() == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert without_near_duplicates(docs).count() == 0


def test_components_of_chains(spark):
    rng = random.Random(2)
    chain = list(range(0, 60, 2))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(101, 100), (103, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(2, 60, 2)} | {101: 100, 103: 100}
