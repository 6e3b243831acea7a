"""The sharded trie equals one of nested dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sensorcast.llm.prefix_trie import conversation_trie, subtree_sums

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        above = members[node[:-1]][0] if node else None
        rows.append((convs[0], len(node), above, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def _rows(frame):
    assert frame.columns == COLUMNS
    return sorted(map(tuple, frame.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("shard", [1, 40, 200_000])
def test_equals_nested_dictionaries(spark, shard):
    rng = random.Random(8)
    # Turns made up for the test.
    turns = [("user", "a b"), ("usera", " b"), ("", "one two three"), ("user", ""), ("assistant", "é 　x"), ("tool", "w " * 30_000)]
    conversations = {c: [rng.choice(turns[: rng.choice([2, 6])]) for _ in range(rng.randrange(6))] for c in rng.sample(range(5000), 400)}
    conversations |= {c: [turns[0], turns[2]] for c in range(6000, 6500)}
    conversations[7000] = [("user", str(k)) for k in range(3000)]
    rows = [(c, k, r or None, t or None) if r or t else (c, k, "", None) for c, own in conversations.items() for k, (r, t) in enumerate(own)]
    rows += [(c, None, None, None) for c in conversations]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, depth int, key string")
    assert _rows(conversation_trie(frame, shard)) == plain_trie(conversations)


def test_order_of_turns_and_no_conversations(spark):
    rows = [(1, 2, "u", "c"), (1, None, "u", "a"), (1, 1, "u", "b"), (1, 1, "u", "b"), (2, 5, "u", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert _rows(conversation_trie(frame)) == plain_trie({1: [("u", x) for x in "abbc"], 2: [("u", "a")]})
    assert conversation_trie(frame.limit(0)).count() == 0


def test_sums_pass_through_parents_once():
    parent, depth = np.array([-1, 0, 0, 1, 3]), np.array([0, 1, 1, 2, 3])
    assert subtree_sums(parent, depth, np.array([[1], [2], [4], [8], [16]])).ravel().tolist() == [31, 26, 4, 24, 16]
