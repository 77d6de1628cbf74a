"""The tree of common beginnings against a plain version.  All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from larder.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string, depth string"


def plain_nodes(conversations):
    """Nodes of ``{conversation: [(role, text), ...]}`` from all their beginnings."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def conversations():
    pick, found = random.Random(8), {}
    for conv in range(300):
        start = found[pick.randrange(conv)] if conv and pick.random() < 0.6 else []
        start = start[: pick.randint(0, len(start))]
        found[conv] = start + [(pick.choice(["user", "assistant", ""]), pick.choice(["ok", "", "é" * 9, "a b", str(conv)])) for _ in range(pick.randint(0, 4))]
    # Many copies, a very long conversation and one that goes on behind it.
    found |= {conv: found[7] + [("user", "again")] for conv in range(300, 500)}
    found[500] = [("user", str(i % 7)) for i in range(150)]
    found[501] = found[500] + [("user", "more")]
    return found


@pytest.mark.parametrize("shard_turns", [500_000, 60])
def test_nodes_equal_plain_ones(spark, conversations, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rows = [(c, i, role or None, text or None, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_trie.prefix_nodes(spark.createDataFrame([*rows, (None, 1, "user", "lost", "", "")], TURNS), ids).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == plain_nodes(conversations)


def test_order_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 1, "user", "a"), (2, 5, "user", "b"), (2, 5, "user", "b")]
    got = prefix_trie.prefix_nodes(spark.createDataFrame([(*r, "", "") for r in rows], TURNS)).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == plain_nodes({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b"), ("user", "b")]})


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_nodes(none).count() == 0
    got = prefix_trie.prefix_nodes(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == plain_nodes({3: [], 4: []})


def test_double_array_holds_its_sequences_alone():
    pick = random.Random(2)
    held = sorted({tuple(pick.randrange(40) for _ in range(pick.randint(0, 5))) for _ in range(500)})
    flat = lambda rows: (np.array([c for r in rows for c in r], dtype=np.int64), np.append(0, np.cumsum([len(r) for r in rows])))
    tree = prefix_trie.DoubleArray(*flat(held))
    beginnings = {r[:i] for r in held for i in range(1, len(r) + 1)}
    assert (tree.check >= 0).sum() == len(beginnings) and tree.end < 2 * len(beginnings)
    for row in held + [tuple(pick.randrange(41) for _ in range(4)) for _ in range(500)]:
        slots = tree.walk(*flat([row]))
        assert [s >= 0 for s in slots] == [row[: i + 1] in beginnings for i in range(len(row))]
