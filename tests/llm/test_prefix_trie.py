"""The trie of conversations against one that is built node by node."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from basketlab.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, parts int"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), leaves[n], len(children[n]), saved[n])
                   for n, m in members.items())


def found_nodes(spark, rows, ids=None) -> Counter:
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    ids = ids and spark.createDataFrame([(i,) for i in ids], "conv_id long")
    nodes = prefix_trie.build(prefix_trie.paths_of(turns, ids)).drop("high", "low")
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_leaves", "n_children", "saved_tokens"]
    return Counter(map(tuple, nodes.collect()))


@pytest.mark.parametrize("last_rows", [4, 2000])
def test_equals_a_trie_built_node_by_node(spark, monkeypatch, last_rows):
    """With few rows in the last round, nodes stay open over several rounds."""
    monkeypatch.setattr(prefix_trie, "LAST_ROWS", last_rows)
    rng = random.Random(last_rows)
    # Made-up chat turns.
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "a b  c\n d", "", "é ß"]))
    start = [turn() for _ in range(300)]
    talks = {i: [turn() for _ in range(rng.randint(1, 6))] for i in range(200)}
    talks |= {i: start[:rng.choice([1, 5, 290, 299])] + talks[i - 200] for i in range(200, 240)}
    talks |= {i: talks[7] for i in range(300, 340)} | {400: start, 401: []}
    rows = [(i, n, *t) for i, turns in talks.items() for n, t in enumerate(turns)]
    rng.shuffle(rows)
    assert found_nodes(spark, rows, list(talks)) == expected_nodes(talks)


def test_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, and rows without a conversation are left out."""
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (2, 5, "", ""), (2, 9, "user", "a b"), (None, 1, "user", "a"),
            (3, 1, "user", "a b"), (3, 1, "user", "a b"), (-4, 1, "use", "ra b")]
    talks = {1: [("", ""), ("user", "a b")], 2: [("", ""), ("user", "a b")], 3: [("user", "a b")] * 2, -4: [("use", "ra b")]}
    assert found_nodes(spark, rows) == expected_nodes(talks)


def test_no_conversations(spark):
    assert not found_nodes(spark, [])
