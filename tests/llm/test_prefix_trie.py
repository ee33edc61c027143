"""The prefix trie against a dictionary of all beginnings. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.prefix_trie import NodeTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def trie(conversations: dict[int, list[tuple[str, str]]]):
    """The nodes of the trie as sorted tuples, from every conversation's list of (role, text)."""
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
    return sorted(
        (
            members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(str(c) for c in members[n] if len(conversations[c]) == len(n)).encode()).hexdigest(),
        )
        for n in members
    )


def rows(result):
    return sorted(tuple(-1 if v is None else v for v in r) for r in result.collect())


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(2)
    said = ["Hello there", "", "a b  c\td", "é", "\x1c x", "long " * 900]
    talks = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(said)) for _ in range(rng.randint(1, 5))] for c in range(0, 9000, 30)}
    talks |= {c: [("user", "same"), ("assistant", "answer here"), ("user", "thanks")] for c in range(1, 9000, 60)}
    talks[7] = [("user", f"turn {i}") for i in range(500)]
    talks[8] = talks[7][:400]
    return talks


@pytest.mark.parametrize("branch", [3, 100, 20_000])
def test_trie_equals_brute_force(spark, talks, branch):
    """With a low limit most nodes are in the trunk; with a high one only the root is."""
    table = [(c, i, role or None, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(table, TURNS).repartition(5).withColumns({c: F.lit("x") for c in ("depth", "high", "words", "content")})
    silent = spark.createDataFrame([(5,), (11_000,), (7,), (7,)], "conv_id long")
    assert rows(prefix_trie(table, silent, branch)) == trie(talks | {5: [], 11_000: []})


def test_odd_rows(spark):
    turns = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a"), (2, -5, "user", "b"), (2, 3, "user", "a")]
    table = spark.createDataFrame(turns, TURNS)
    b, a = ("user", "b"), ("user", "a")
    assert rows(prefix_trie(table)) == trie({1: [b, a, a], 2: [b, a]})
    assert prefix_trie(table.limit(0)).collect() == []


def test_slots_are_minimal_and_know_foreign_digests():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-(2**63), 2**63 - 1, (2, 5000))
    high[:50] = high[50]
    table = NodeTable(high, low)
    assert sorted(table.slots(high, low)) == list(range(5000))
    assert set(table.slots(high, low + 1)) == {-1}
    with pytest.raises(ValueError):
        NodeTable(np.r_[high, high[:1]], np.r_[low, low[:1]])
