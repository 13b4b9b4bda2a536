"""The trie of conversations on made-up turns, against one built turn by turn."""

from __future__ import annotations

import random

import pytest

from tickwise.llm import prefix_trie, tables


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> tuple[set, set]:
    """All nodes and all ends, from sets of members of every prefix."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in below)
    nodes = {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n]) for n, m in members.items()
    }
    return nodes, {(conv, len(turns), min(members[tuple(turns)])) for conv, turns in conversations.items()}


def invented(seed: int, most: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    said = [("user", "é" * rng.randint(0, 4)) for _ in range(3)] + [("assistant", "yes")]
    found: dict[int, list[tuple[str, str]]] = {}
    for conv in range(0, 240, 2):
        old = found[rng.choice(list(found))] if found and rng.random() < 0.8 else []
        found[conv] = old[: rng.randint(0, len(old))] + [rng.choice(said) for _ in range(rng.randint(0, most))]
    return found


@pytest.mark.parametrize(("seed", "most", "block"), [(1, 3, 32), (2, 3, 2), (3, 9, 3), (4, 0, 32)])
def test_trie_equals_the_plain_one(spark, seed, most, block):
    tables.prepare(spark)
    talks = invented(seed, most)
    rows = [(conv, i or None, role, text or None, 1) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "none", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block int").repartition(3)
    ids = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(turns, ids, block)
    want_nodes, want_ends = plain_trie(talks)
    assert sorted(map(tuple, ends.collect())) == sorted(want_ends)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(want_nodes)
    assert set(found) == want_nodes


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [x.count() for x in prefix_trie.prefix_trie(turns)] == [0, 0]
