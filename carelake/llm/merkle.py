"""Merkle trees over a dataset's rows, to prove that single rows are unchanged.

The rows of each group are the leaves of a tree, in order of their id, and the
groups' roots are the leaves of one more tree, whose root stands for the whole
dataset.  A node is the SHA-256 of its children's digests as lower-case hex
text, one after the other.

While a node is hashed, a copy of the hash state is kept before each child.
To see what the root would be with another value in one leaf, hashing resumes
from the copy before that leaf: it takes the new value and the children to its
right only, and so on up to the root.

Trees are cut into blocks of some levels, each small enough for one task.  The
roots of the blocks are the leaves of the next tier of blocks, so the work
spreads however many rows one group has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.store import stored
from carelake.operators.joins import join_checked

BLOCK_LEAVES = 4096
TOP = -1

NODE = "of_tree long, of_block long, total long, digest string"
STEPS = "array<struct<slot: int, children: array<string>>>"


def leaf(*values: Column | str) -> Column:
    """The digest of a row: each value as text after its length in bytes and a
    colon, or ``-`` for null."""
    text = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]).cast("binary"), 256)


class Node:
    """The digest of some children, and the hash states before each of them."""

    def __init__(self, children: Sequence[bytes]):
        self.children, self.before = children, []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def replaced(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in one slot."""
        state = self.before[slot].copy()
        state.update(child)
        for right in self.children[slot + 1:]:
            state.update(right)
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot]) + b"".join(self.children[slot + 1:])


def block_levels(leaves: Sequence[bytes], total: int, fanout: int, size: int) -> list[list[Node]]:
    """The levels above the leaves of one block, lowest first.

    The tree has ``total`` leaves in blocks of ``size``; a block ends where
    the next tier begins, or at the root.
    """
    levels = []
    while total > 1 and size > 1:
        levels.append([Node(leaves[i: i + fanout]) for i in range(0, len(leaves), fanout)])
        leaves = [node.digest for node in levels[-1]]
        total, size = -(-total // fanout), size // fanout
    return levels


def _ordered(table: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    table = table.sort_by("place")
    return table, [x.encode() for x in table["digest"].to_pylist()], table["total"][0].as_py()


def _in_order(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, a number for each group, ``place``, from 0 within it, and
    ``total``, its size.  Groups are numbered in ascending order.

    Rows are sorted by range, so one large group takes many tasks.
    """
    tied = rows.withColumn("tie", F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in (group, *order, "tie")]
    lines = stored(spark, tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
                   .withColumn("line", F.monotonically_increasing_id()), "merkle-leaves")
    # The upper bits of a line's number tell its partition.
    part = F.shiftright("line", 33)
    parts = lines.groupBy(F.col(group).alias("g"), part.alias("part")).agg(
        F.min("line").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("g")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("g", "part", "first", F.min("first").over(whole).alias("tree"),
                         F.sum("n").over(whole).alias("total"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("past"))
    return (join_checked(lines, parts, F.col(group).eqNullSafe(F.col("g")) & (part == F.col("part")), "inner")
            .withColumn("place", F.col("line") - F.col("first") + F.col("past"))
            .drop("g", "part", "first", "past", "line"))


def _block(size: int) -> Column:
    return F.floor(F.col("place") / size).cast("long").alias("block")


def _tier(spark: SparkSession, nodes: DataFrame, fanout: int, size: int) -> DataFrame:
    """The root of each block of ``nodes``."""
    def root(key: tuple, table: pa.Table) -> pa.Table:
        _, digests, total = _ordered(table)
        levels = block_levels(digests, total, fanout, size)
        top = levels[-1][0].digest if levels else digests[0]
        return pa.table({"of_tree": [key[0].as_py()], "of_block": [key[1].as_py()],
                         "total": [-(-total // size)], "digest": [top.decode()]})

    return nodes.select("tree", _block(size), "place", "total", "digest").groupBy("tree", "block") \
        .applyInArrow(root, NODE)


def _paths(nodes: DataFrame, above: DataFrame, fanout: int, size: int) -> DataFrame:
    """The steps from each node to the top, from those of the blocks' roots."""
    def down(here: pa.Table, root: pa.Table) -> pa.Table:
        here, digests, total = _ordered(here)
        levels, rest = block_levels(digests, total, fanout, size), root["path"][0].as_py()
        steps = []
        for i in range(len(digests)):
            own = []
            for level in levels:
                i, slot = divmod(i, fanout)
                own.append({"slot": slot, "children": [x.decode() for x in level[i].children]})
            steps.append(own + rest)
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))
        return pa.table({"of_tree": here["of_tree"], "of_block": here["of_block"], "path": pa.array(steps, kind)})

    return _beside(nodes.select("tree", _block(size), "place", "total", "digest", "of_tree", "of_block"), above) \
        .applyInArrow(down, f"of_tree long, of_block long, path {STEPS}")


def _beside(nodes: DataFrame, above: DataFrame):
    """Blocks of nodes, each with the path of its root."""
    return nodes.groupBy("tree", "block").cogroup(
        above.select(F.col("of_tree").alias("tree"), F.col("of_block").alias("block"), "path")
        .groupBy("tree", "block"))


def prove(spark: SparkSession, rows: DataFrame, group: str, id: str, fanout: int = 2) -> DataFrame:
    """Check each row's received digest against the root of the whole dataset.

    ``rows`` have ``leaf``, the digest in the dataset, and ``received``, that
    of the copy to check.  Returned are ``id``, ``group``, ``leaf`` and:

    - ``subroot`` and ``root``, of the row's group and of the dataset;
    - ``proof_sha256``, of all sibling digests from the leaf up to the root;
    - ``folded_root``, the root with the received digest in the leaf's place;
    - ``verified``, whether that is the root.

    Leaves ascend by ``id`` within their group, and groups by name, nulls
    first.  Rows with the same id are ordered by digest.  A group of one row
    has its leaf as its root.  Without rows there is no result.
    """
    size = fanout
    while size * fanout <= BLOCK_LEAVES:
        size *= fanout
    leaves = stored(spark, _in_order(spark, rows.select(
        F.col(f"`{id}`").alias("id"), F.col(f"`{group}`").alias("group"),
        F.col("leaf").alias("digest"), "received"), "group", ["id", "digest"]), "merkle-places")

    def roots(nodes: DataFrame, tiers: list[DataFrame]) -> DataFrame:
        """Add tiers until every tree has one root."""
        largest = nodes.agg(F.max("total")).first()[0] or 1
        while True:
            made = stored(spark, _tier(spark, nodes, fanout, size), "merkle-nodes")
            largest = -(-largest // size)
            if largest == 1:
                return made
            nodes = made.withColumn("tree", F.col("of_tree")).withColumn("place", F.col("of_block"))
            tiers.append(nodes)

    tiers: list[DataFrame] = []
    subroots = roots(leaves, tiers)
    tops = stored(spark, _in_order(spark, subroots.drop("total").withColumn("all", F.lit(TOP)), "all", ["of_tree"])
                  .withColumn("tree", F.lit(TOP).cast("long")), "merkle-subroots")
    tiers.append(tops)
    top = roots(tops, tiers)
    root = top.first()
    above = top.select("of_tree", "of_block", F.array().cast(STEPS).alias("path"))
    for nodes in reversed(tiers):
        above = stored(spark, _paths(nodes, above, fanout, size), "merkle-paths")

    def fold(here: pa.Table, above: pa.Table) -> pa.Table:
        here, digests, total = _ordered(here)
        levels = block_levels(digests, total, fanout, size)
        upper = [(step["slot"], Node([x.encode() for x in step["children"]]))
                 for step in above["path"][0].as_py()]
        folded, proofs = [], []
        for i, value in enumerate(here["received"].to_pylist()):
            value, proof = value.encode(), hashlib.sha256()
            for level in levels:
                i, slot = divmod(i, fanout)
                value = level[i].replaced(slot, value)
                proof.update(level[i].siblings(slot))
            for slot, node in upper:
                value = node.replaced(slot, value)
                proof.update(node.siblings(slot))
            folded.append(value.decode())
            proofs.append(proof.hexdigest())
        return here.select(["id", "group", "tree", "digest"]).append_column(
            "proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(folded))

    kind = dict(leaves.dtypes)
    proved = _beside(leaves.withColumn("block", _block(size)), above).applyInArrow(
        fold, f"id {kind['id']}, group {kind['group']}, tree long, digest string, proof_sha256 string, folded_root string")
    names = subroots.select(F.col("of_tree").alias("tree"), F.col("digest").alias("subroot"))
    whole = F.lit(root.digest if root else None).cast("string")
    return join_checked(proved, names, "tree", "inner").select(
        F.col("id").alias(id), F.col("group").alias(group), F.col("digest").alias("leaf"), "subroot",
        whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
