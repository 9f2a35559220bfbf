"""The trie of conversations against one built by comparing whole beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import conversation_trie as ct


def plain_trie(conversations):
    """Nodes by brute force from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for node, convs in members.items():
        d = len(node)
        subtree = [x for x in members if x[:d] == node]
        children = [x for x in subtree if len(x) == d + 1]
        leaves = [x for x in subtree if not any(y[: len(x)] == x and len(y) > len(x) for y in members)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == d)
        parent = min(members[node[:-1]]) if d else None
        rows.append((min(convs), d, parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def random_conversations(seed, n):
    """Made-up chat turns from few texts, so that many conversations begin alike or are equal."""
    r = random.Random(seed)
    found = {}
    for i in range(n):
        if found and r.random() < 0.3:
            found[i * 7] = list(r.choice(list(found.values())))
        else:
            found[i * 7] = [(r.choice(["user", ""]), r.choice(["", "a", "hello é", "x" * 40])) for _ in range(r.choice([0, 1, 2, 3, 3, 9]))]
    return found


@pytest.mark.parametrize("seed, n, turns_per_range", [(1, 1, 10), (2, 60, 10), (3, 60, 1_000_000), (4, 90, 25)])
def test_trie_equals_brute_force(spark, monkeypatch, seed, n, turns_per_range):
    monkeypatch.setattr(ct, "TURNS_PER_RANGE", turns_per_range)
    conversations = random_conversations(seed, n)
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, depth string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, ct.prefix_trie(turns, everyone).collect()), key=str) == plain_trie(conversations)


def test_equal_conversations_over_many_ranges(spark, monkeypatch):
    """Copies of one made-up conversation, and longer ones that begin with it."""
    monkeypatch.setattr(ct, "TURNS_PER_RANGE", 30)
    conversations = {i: [("user", "hi"), ("bot", "yes")] + [("user", str(i))] * (i % 5 == 0) for i in range(120)}
    turns = spark.createDataFrame([(c, t, *x) for c, v in conversations.items() for t, x in enumerate(v)], "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, ct.prefix_trie(turns).collect()), key=str) == plain_trie(conversations)


def test_no_conversations(spark):
    assert ct.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_sparse_minimum():
    values = np.random.default_rng(1).integers(0, 9, 37)
    first = np.arange(30)
    last = first + first % 7
    assert ct.SparseMin(values).between(first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last)]
