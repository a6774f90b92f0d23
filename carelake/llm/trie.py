"""The tree of shared beginnings in a log of conversations.

Conversations that start with the same turns share the nodes of a trie, one
node for each distinct beginning.  Its sizes show what training on the log
would repeat, and how much caching shared prefixes would save.

Sorted by their beginnings, conversations are dealt to shards.  Each shard
numbers its distinct turns and packs its part of the trie into a double array:
the child of node ``s`` for turn ``t`` lies at ``base[s] + t``, where ``check``
holds ``s``.  Walking all conversations through the arrays gives the nodes.
Beginnings that several shards share are merged by their hash afterwards.

Long conversations are cut into segments, which are walked on their own, so no
conversation and no shared beginning has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.chat import prefixes
from carelake.llm.store import stored
from carelake.llm.text import in_chunks
from carelake.operators.joins import checked

SEGMENT_TURNS = 256
SHARD_TURNS = 50_000
SORTED_TURNS = 8          # turns by which conversations are sorted into shards
ENDS_RANGE = 256          # conversation ids that are listed together
HEAVY_CHILDREN = 10_000   # nodes with more children are joined by broadcast
TRIES = 64

NODE = "struct<h1: long, h2: long>"
FREE = -1


class DoubleArray:
    """A trie over small integers; node 0 is the root."""

    def __init__(self):
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _reserve(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE))

    def add(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give nodes without children their children, sorted by parent and label."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        count = np.diff(first, append=len(parents))
        for start, n in zip(first[count > 1], count[count > 1]):
            self._place(parents[start], labels[start: start + n])
        # An only child takes any free slot.
        lone = first[count == 1]
        self._reserve(np.count_nonzero(self.check != FREE) + len(lone))
        slots = np.flatnonzero(self.check == FREE)[: len(lone)]
        self.base[parents[lone]], self.check[slots] = slots - labels[lone], parents[lone]

    def _place(self, parent: int, labels: np.ndarray) -> None:
        """Put the children at the first of some offsets where all slots are free."""
        free = np.flatnonzero(self.check == FREE)[:TRIES]
        for slot in [*free, len(self.check)]:
            slots = slot - labels[0] + labels
            self._reserve(slots[-1] + 1)
            if np.all(self.check[slots] == FREE):
                self.base[parent], self.check[slots] = slot - labels[0], parent
                return

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``labels``, or -1 where there is none."""
        slots = self.base[nodes] + labels
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def pack(labels: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> DoubleArray:
    """The trie of the sequences ``labels[start: start + length]``."""
    trie, at = DoubleArray(), np.zeros(len(starts), np.int64)
    for depth in range(lengths.max(initial=0)):
        live = np.flatnonzero(lengths > depth)
        children = np.unique(np.stack([at[live], labels[starts[live] + depth]]), axis=1)
        trie.add(*children)
        at[live] = trie.step(at[live], labels[starts[live] + depth])
    return trie


def walk(trie: DoubleArray, labels: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The node that each label of the sequences leads to."""
    found, at = np.zeros(len(labels), np.int64), np.zeros(len(starts), np.int64)
    for depth in range(lengths.max(initial=0)):
        live = np.flatnonzero(lengths > depth)
        at[live] = found[starts[live] + depth] = trie.step(at[live], labels[starts[live] + depth])
    return found


def dense(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Numbers from 0 for distinct turns, so that most siblings are neighbours."""
    order = np.argsort(depth, kind="stable")
    _, first, inverse = np.unique(turns[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(turns), np.int64)
    out[order] = rank[inverse]
    return out


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard, with its own counts."""
    for batch in batches:
        sizes = pc.list_value_length(batch["turns"]).to_pylist()
        for part in in_chunks(sizes, SHARD_TURNS):
            rows = batch.slice(part.start, part.stop - part.start)
            flat = rows["turns"].flatten()
            column = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}
            lengths = np.array(sizes[part])
            starts = np.cumsum(lengths) - lengths
            depth = np.arange(len(flat)) - np.repeat(starts, lengths)
            above = {h: np.roll(column[h], 1) for h in ("h1", "h2")}
            for h in above:
                above[h][starts] = rows["above"].field(h).to_numpy(zero_copy_only=False)
            # A segment's first turn stands for all turns before it, too.
            labels = dense(np.where(depth == 0, column["h1"], column["said"]), depth)
            nodes = walk(pack(labels, starts, lengths), labels, starts, lengths)
            _, first, group, count = np.unique(nodes, return_index=True, return_inverse=True, return_counts=True)
            smallest = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(smallest, group, np.repeat(rows["conv_id"].to_numpy(), lengths))
            pair = lambda a: pa.StructArray.from_arrays([pa.array(a[h][first]) for h in ("h1", "h2")], ["h1", "h2"])
            yield pa.RecordBatch.from_pydict({
                "node": pair(column), "parent": pair(above), "depth": column["position"][first],
                "chars": column["chars"][first], "n_convs": count, "conv_id": smallest})


def _ends_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's list of ids, which comes in parts, in order."""
    now, state, done = None, None, []
    flush = lambda rows: pa.RecordBatch.from_pylist(
        [{"node": node, "ends": ends} for node, ends in rows],
        pa.schema([("node", pa.struct([("h1", pa.int64()), ("h2", pa.int64())])), ("ends", pa.string())]))
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            if node != now:
                if state:
                    done.append((now, state.hexdigest()))
                now, state = node, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.as_py().encode())
        yield flush(done)
        done = []
    if state:
        yield flush([(now, state.hexdigest())])


def _below(nodes: DataFrame) -> DataFrame:
    """Sums over each node and the deeper ones that have the same ``conv_id``."""
    block = F.floor(F.col("depth") / 1000).alias("block")
    blocks = nodes.groupBy("conv_id", block).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.sum(c).over(deeper), F.lit(0)).alias(f"more_{c}")
                                                 for c in ("leaf", "saved")])
    here = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    return nodes.select("*", block).join(blocks, ["conv_id", "block"]).select(
        "conv_id", "node", "depth", *[(F.sum(c).over(here) + F.col(f"more_{c}")).alias(c) for c in ("leaf", "saved")])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  The few nodes that very many have as parent
    are broadcast, so that their children need not meet in one task."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    heavy = checked(parents.where(F.col("n_children") > HEAVY_CHILDREN).drop("n_children"))
    light = parents.where(F.col("n_children") <= HEAVY_CHILDREN).drop("n_children")
    return nodes.join(heavy, "parent").unionByName(
        nodes.join(heavy, "parent", "left_anti").join(light, "parent", "left"))


def prefix_nodes(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``; ``turn`` only
    orders them, nulls first and ties by role and text, and a null role or text
    is empty.  ``conversations`` may name further ``conv_id`` without turns.
    Turns without ``conv_id`` take no part.  The columns are:

    - ``conv_id``: the smallest id of a conversation with this beginning
    - ``depth``: its number of turns; the root, with none, has all as members
    - ``parent_conv_id``: the same id for the beginning without its last turn
    - ``n_convs``, ``n_children``: members, and distinct next turns
    - ``n_leaves``: beginnings from here on that nothing continues
    - ``saved_tokens``: characters that members repeat, from here on
    - ``ends_sha256``: the hash of the ids that end here, ascending, with commas

    ``conv_id`` and ``depth`` are unique together.  Without conversations there
    is no row.
    """
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    hashed = stored(spark, prefixes(named).select(
        "conv_id", F.col("position").cast("long").alias("position"), F.struct("h1", "h2").alias("node"),
        F.xxhash64("role", "text").alias("said"), F.length("text").cast("long").alias("chars")), "trie-turns")
    ids = hashed.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = stored(spark, ids.distinct(), "trie-conversations")

    root = F.struct(F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"))
    item = F.struct("position", "node.h1", "node.h2", "said", "chars")
    segments = hashed.groupBy("conv_id", F.floor((F.col("position") - 1) / SEGMENT_TURNS).alias("segment")).agg(
        F.sort_array(F.collect_list(item)).alias("turns"))
    last = F.element_at("turns", -1)
    before = F.lag(F.struct(last["h1"].alias("h1"), last["h2"].alias("h2"))).over(
        Window.partitionBy("conv_id").orderBy("segment"))
    beginning = F.transform(F.slice("turns", 1, SORTED_TURNS), lambda t: t.h1)
    shards = (segments.select("conv_id", F.coalesce(before, root).alias("above"), "turns", beginning.alias("beginning"))
              .repartitionByRange("beginning", "conv_id").sortWithinPartitions("beginning", "conv_id")
              .select("conv_id", "above", "turns"))
    local = shards.mapInArrow(_shard_nodes, f"node {NODE}, parent {NODE}, depth long, chars long, n_convs long, conv_id long")
    merged = local.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    top = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast(NODE).alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("chars"), "n_convs", "conv_id")
    merged = stored(spark, merged.unionByName(top), "trie-nodes")

    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(spark, merged.join(children, "node", "left").select(
        "node", "parent", "depth", "n_convs", "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "trie-children")

    # A node's subtree holds what its own conversation has from here on, and all
    # that is counted for members whose own nodes start deeper.
    own = stored(spark, _below(nodes), "trie-sums")
    start = own.groupBy("conv_id").agg(F.min(F.struct("depth", "leaf", "saved")).alias("s")).select("conv_id", "s.*")
    shared = hashed.select("conv_id", "node", "position").unionByName(ids.select(
        "conv_id", root.alias("node"), F.lit(0).cast("long").alias("position")))
    others = shared.join(start, "conv_id").where("position < depth").select("node", "leaf", "saved")
    sums = own.select("node", "leaf", "saved").unionByName(others).groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    end = hashed.groupBy("conv_id").agg(F.max_by("node", "position").alias("node"))
    ends = ids.join(end, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node"))
    lists = ends.groupBy("node", F.floor(F.col("conv_id") / ENDS_RANGE).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = (lists.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(_ends_hashes, f"node {NODE}, ends string"))
    return (_with_parents(nodes).join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
