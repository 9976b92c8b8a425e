"""Subtree totals and the tree of shared beginnings, against walks over small made-up trees."""

from __future__ import annotations

import random

import pytest

from landfall.llm import prefix_trie
from landfall.llm.contraction import subtree_totals


def test_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(2)
    parents = {0: None, 1_000: None, 5_000: None}
    parents |= {i: i - 1 for i in range(1, 200)}  # a chain
    parents |= {i: 1_000 for i in range(1_001, 1_100)}  # a star
    for i in range(5_001, 5_300):
        parents[i] = rng.randrange(max(5_000, i - 9), i)
    values = {i: rng.choice([None, 0, 1, -7, 2**40]) for i in parents}
    totals = {i: [values[i] or 0, 1] for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            totals[parents[i]] = [a + b for a, b in zip(totals[parents[i]], totals[i])]
    rows = [(i, p, values[i], 1, "x") for i, p in parents.items()]
    rng.shuffle(rows)
    tree = spark.createDataFrame(rows, "node long, parent long, a long, b int, kid string")
    assert {r[0]: list(r[1:]) for r in subtree_totals(tree, ["a", "b"]).collect()} == totals
    assert subtree_totals(tree.limit(0), ["a", "b"]).collect() == []


def expected(turns, ids):
    paths = {i: [] for i in ids if i is not None}
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[1] is not None, t[1])):
        paths.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), set()).add(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(q[:-1] == p for q in below if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        ends = sorted(c for c in convs if len(paths[c]) == len(path))
        nodes[min(convs), len(path)] = (parent, len(convs), len(children), leaves, saved, ends)
    return nodes


@pytest.mark.parametrize("block", [4096, 3])
def test_matches_a_walk_over_all_beginnings(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "_BLOCK", block)
    rng = random.Random(block)
    said = [("user", "hello"), ("user", None), (None, "é" * 9), ("assistant", "hello"), ("assistant", "")]
    turns = []
    for conv in range(80):
        turns += [(conv, t if t else None, *rng.choice(said[:2] if t < 4 else said)) for t in range(rng.randint(0, 9))]
    turns += [(90 + i, t, "user", "again") for i in range(9) for t in range(30)]  # one conversation, often
    turns += [(None, 1, "user", "lost")]
    ids = [*range(85), None]
    rng.shuffle(turns)
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    nodes, ends = prefix_trie.conversation_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    ended = {}
    for r in ends.collect():
        ended.setdefault(r["node"], []).append(r["conv_id"])
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    got = {(r["conv_id"], r["depth"]): (*[r[c] for c in columns], sorted(ended.get(r["node"], []))) for r in nodes.collect()}
    assert got == expected(turns, ids)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [t.count() for t in prefix_trie.conversation_trie(none, none)] == [0, 0]
