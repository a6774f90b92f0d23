"""Links between similar rows, and the groups that they connect.

Candidates are rows that share a key.  A key held by many rows is cut into
tiles, so that no task has to hold or compare a whole group, and each task
returns its links as a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.store import stored

TILE_ROWS = 2048


def in_tiles(rows: DataFrame, keys: list[str], id: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal rows so that any two with equal ``keys`` meet in some tile pair.

    Adds ``low`` and ``high``, a pair of tiles, and ``tile``, the row's own.
    Keys with at most ``tile_rows`` rows have the pair (0, 0) only; a larger
    one is spread over about as many tiles as it needs, and its rows are
    repeated once for each tile.
    """
    large = (rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > tile_rows)
             .select(*keys, F.ceil(F.col("_rows") / tile_rows).cast("int").alias("tiles")))
    tiles = F.coalesce("tiles", F.lit(1))
    other = F.col("other")
    return (rows.join(large, keys, "left")
            .withColumn("tile", F.pmod(F.xxhash64(id), tiles).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .withColumn("low", F.least("tile", other)).withColumn("high", F.greatest("tile", other))
            .drop("tiles", "other"))


def meet(tiled: DataFrame, keys: list[str], run: Callable, schema: str) -> DataFrame:
    """Bring each key's tile pairs together and apply ``run`` to Arrow tables.

    ``run`` gets tables that hold whole tile pairs, sorted, with a column
    ``group`` numbering them, and yields record batches.
    """
    place = [*keys, "low", "high"]

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = _starts(batch, place)
            if waiting and not _same_place(waiting[-1], batch, place):
                new[0] = True
            elif waiting:
                new[0] = False
            first = np.flatnonzero(new)
            if not len(first):
                waiting.append(batch)
                continue
            cut = int(first[-1])            # the last group may go on in the next batch
            done = pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = [batch.slice(cut)]
            if done.num_rows:
                yield from run(_numbered(done, place))
        if waiting:
            yield from run(_numbered(pa.Table.from_batches(waiting), place))

    return (tiled.repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(whole_groups, schema))


def _starts(rows, place: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for name in place:
        values = np.asarray(rows[name])
        new[1:] |= values[1:] != values[:-1]
    return new


def _same_place(before: pa.RecordBatch, after: pa.RecordBatch, place: list[str]) -> bool:
    return all(before[name][-1] == after[name][0] for name in place)


def _numbered(rows: pa.Table, place: list[str]) -> pa.Table:
    rows = rows.combine_chunks()
    return rows.append_column("group", pa.array(np.cumsum(_starts(rows, place))))


def candidates(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows that the tile pair has to compare, in arrays.

    Within one tile each pair comes once; of two different tiles only the
    pairs across come, as the tiles compare their own rows elsewhere.
    """
    group, tile = np.asarray(rows["group"]), np.asarray(rows["tile"])
    across = np.asarray(rows["low"]) != np.asarray(rows["high"])
    left = np.arange(len(group))
    for distance in range(1, len(group)):
        left = left[left + distance < len(group)]
        left = left[group[left] == group[left + distance]]
        if not len(left):
            return
        right = left + distance
        wanted = ~across[left] | (tile[left] != tile[right])
        if wanted.any():
            yield left[wanted], right[wanted]


def forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows, the lowest row that the links connect it to."""
    root = np.arange(size)
    while True:
        lowest = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], lowest)
        np.minimum.at(root, root[right], lowest)
        while True:
            higher = root[root]
            if (higher == root).all():
                break
            root = higher
        if (root == before).all():
            return root


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for linked nodes.

    ``links`` has the columns ``a`` and ``b``.  Rounds alternate between
    tying every node's larger neighbours and its smaller ones to the smallest
    of them, which ends after about log(n) rounds with one star for each
    component.  Each round is stored, so no plan grows with the rounds.
    """
    stars = stored(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Larger neighbours move to the smallest node in reach.
        larger = (stars.select(F.col("b").alias("a"), F.col("a").alias("other"))
                  .join(lowest, "a").where("other <> low").select(F.col("other").alias("a"),
                                                                  F.col("low").alias("b")).distinct())
        # Then each node's smaller neighbours, and it, move to their smallest.
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = stored(spark, larger.join(smallest, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                               .alias("link")).select("link.a", "link.b").where("a <> b").distinct(),
                       "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
