"""Merkle roots, proofs and folds against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from carelake.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], at: int | None, fanout: int) -> tuple[str, str]:
    """The root, and the siblings on the way up from one leaf."""
    proof = ""
    while len(nodes) > 1:
        if at is not None:
            first = at - at % fanout
            proof += "".join(x for i, x in enumerate(nodes[first: first + fanout], first) if i != at)
            at //= fanout
        nodes = [sha(*nodes[i: i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proof


@pytest.mark.parametrize("fanout, block", [(2, 8), (3, 27), (2, 4096)])
def test_proofs_equal_the_plain_version(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    groups = {None: 3, "a": 1, "é": 67, "b": 130, "": 16}
    rows = [(i * 7 % 1000, g) for g, n in groups.items() for i in range(n)]
    rows += [(5, "b"), (5, "b")]      # repeated rows
    table = spark.createDataFrame(rows, "id int, g string")
    own, other = merkle.leaf("id", "g"), merkle.leaf(F.col("id") + F.when(F.col("id") % 7 == 5, 1).otherwise(0), "g")
    found = merkle.prove(spark, table.select("id", "g", own.alias("leaf"), other.alias("received")),
                         "g", "id", fanout).collect()
    assert len(found) == len(rows)

    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {g: sorted((i, sha(text(i), text(g))) for i, x in rows if x == g) for g in groups}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [climb([x for _, x in leaves[g]], None, fanout)[0] for g in names]
    root = climb(subroots, None, fanout)[0]
    expected = []
    for at, g in enumerate(names):
        upper = climb(subroots, at, fanout)[1]
        for i, (id, own) in enumerate(leaves[g]):
            received = sha(text(id + (id % 7 == 5)), text(g))
            changed = [x for _, x in leaves[g]]
            changed[i] = received
            above = list(subroots)
            above[at] = climb(changed, None, fanout)[0]
            expected.append((id, g, own, subroots[at], root, sha(climb([x for _, x in leaves[g]], i, fanout)[1], upper),
                             climb(above, None, fanout)[0], received == own))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_leaves_tell_nulls_and_neighbours_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é")], "x string, y string")
    assert len({r[0] for r in rows.select(merkle.leaf("x", "y")).collect()}) == 5


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(None, None, "ab", "ab")], "id long, g string, leaf string, received string")
    assert merkle.prove(spark, one.limit(0), "g", "id").count() == 0
    row = merkle.prove(spark, one, "g", "id").first()
    assert (row.subroot, row.root, row.proof_sha256, row.verified) == ("ab", "ab", sha(), True)
