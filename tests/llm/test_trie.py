"""Shared beginnings against a dictionary of prefixes; the turns are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from carelake.llm import trie


def plain(turns, ids=()):
    """All nodes by brute force."""
    talks = {i: [] for i in ids}
    for conv, *turn in turns:
        if conv is not None:
            talks.setdefault(conv, []).append(turn)
    key = lambda t: [(x is not None, x or 0) if i == 0 else (x or "") for i, x in enumerate(t)]
    talks = {c: [(r or "", x or "") for _, r, x in sorted(t, key=key)] for c, t in talks.items()}
    members: dict[tuple, list[int]] = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    children: dict[tuple, int] = {}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("segment, shard, heavy", [(256, 50_000, 10_000), (3, 20, 1)])
def test_nodes_equal_brute_force(spark, monkeypatch, segment, shard, heavy):
    monkeypatch.setattr(trie, "SEGMENT_TURNS", segment)
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(trie, "HEAVY_CHILDREN", heavy)
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "tool", None]) if t > 2 else "user", rng.choice(["a", "é🙂", None, "ok"]) if t else "hi")
             for c in range(150) for t in range(rng.randrange(1, 9))]
    turns += [(c, t, "user", "again") for c in (300, 301, 900_000) for t in range(40)]
    turns += [(7, 1, "user", "hi"), (7, None, None, "first"), (7, None, None, "first"), (None, 1, "user", "lost")]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, node int")
    extra = spark.createDataFrame([(5,), (400,), (401,)], "conv_id int")
    found = sorted((tuple(r) for r in trie.prefix_nodes(spark, table, extra).collect()), key=str)
    assert found == plain(turns, (5, 400, 401))


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.prefix_nodes(spark, none).count() == 0
    rows = trie.prefix_nodes(spark, none, spark.range(3).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r) for r in rows] == plain([], range(3))


def test_double_array_holds_every_sequence_and_no_other():
    rng = np.random.default_rng(2)
    talks = {tuple(rng.integers(0, 30, rng.integers(1, 6))) for _ in range(2000)}
    lengths = np.array([len(t) for t in talks])
    labels, starts = np.concatenate([np.array(t) for t in talks]), np.cumsum(lengths) - lengths
    packed = trie.pack(labels, starts, lengths)
    beginnings = {t[:i] for t in talks for i in range(1, len(t) + 1)}
    nodes = trie.walk(packed, labels, starts, lengths)
    assert len(set(nodes)) == len(beginnings) == np.count_nonzero(packed.check != trie.FREE) - 1
    for _ in range(3000):
        at, tried = 0, tuple(rng.integers(0, 31, rng.integers(1, 5)))
        for label in tried:
            at = int(packed.step(np.array([at]), np.array([label]))[0]) if at >= 0 else -1
        assert (at >= 0) == (tried in beginnings)
