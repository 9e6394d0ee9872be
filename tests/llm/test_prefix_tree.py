"""The prefix trie against a plain version, on conversations made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from linework.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def table(spark, conversations):
    return spark.createDataFrame([(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)], SCHEMA)


def expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple((role or "", text or "") for role, text in conversations[c])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((c, len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in children[node])
    return sorted((m[0][0], len(node), members[node[:-1]][0][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
                   sha256(",".join(str(c) for c, length in m if length == len(node)).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("subtree", [3, 50_000])
def test_against_plain_version(spark, monkeypatch, subtree):
    monkeypatch.setattr(prefix_tree, "TURNS_PER_BLOCK", 7)
    random.seed(2)
    turn = lambda: (random.choice(["user", None]), random.choice(["hi", "é", "", None]))
    conversations = {c: [turn() for _ in range(random.randint(1, 5))] for c in random.sample(range(3000), 80)}
    conversations |= {c: [("user", "same")] * 3 for c in range(5000, 7100, 60)}
    conversations[9000] = [("user", "same")] * 30  # several blocks of turns
    silent = spark.createDataFrame([(8000,), (4999,)], "conv_id long")
    numbered = prefix_tree.number_turns(table(spark, conversations))
    found = prefix_tree.prefix_tree(numbered, silent, subtree=subtree).collect()
    assert sorted(map(tuple, found)) == expected(conversations | {8000: [], 4999: []})


def test_turns_are_numbered_by_turn_with_nulls_first(spark):
    rows = [(1, 5, "b", "x"), (1, None, "a", None), (1, 5, "a", "y"), (1, 5, "a", "y"), (None, 1, "a", "z"), (2, 9, None, "q")]
    numbered = prefix_tree.number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, numbered.collect())) == [
        (1, 1, 4, "a", ""), (1, 2, 4, "a", "y"), (1, 3, 4, "a", "y"), (1, 4, 4, "b", "x"), (2, 1, 1, "", "q")]


def test_slots_are_dense_and_tell_unknown_keys():
    keys = np.random.default_rng(0).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    slots = prefix_tree.Slots(keys[:4000])
    assert sorted(slots.find(keys[:4000])) == list(range(4000))
    assert (slots.find(keys[4000:]) == -1).all()


def test_without_turns_or_conversations(spark):
    none = prefix_tree.number_turns(table(spark, {}))
    assert prefix_tree.prefix_tree(none).count() == 0
    only = prefix_tree.prefix_tree(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == expected({4: []})
