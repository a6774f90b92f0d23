"""Near-duplicate vectors by randomised binary codes.

A vector is rotated at random and coded by the signs of its coordinates, one
bit each, with a correction factor that makes inner products estimated from
the code unbiased.  The estimate's confidence bound decides which pairs are
computed exactly; the others cannot reach the threshold.  Pairs are looked for
among vectors that agree on one of several further groups of random signs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import links
from carelake.llm.store import stored

RECALL = 0.999            # of pairs right at the threshold; closer ones are found more surely
CONFIDENCE = 4.0          # standard errors of the estimate
PLANE_BITS = 4
SEED = 7


@functools.cache
def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    basis, upper = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return basis * np.sign(np.diag(upper))


@functools.cache
def hyperplanes(size: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng(SEED + 1).standard_normal((size, tables * bits))


def table_keys(rows: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The bucket of each row in each table: the signs towards some planes."""
    signs = (rows @ hyperplanes(rows.shape[1], tables, bits) > 0).reshape(len(rows), tables, bits)
    return signs @ (1 << np.arange(bits))


def layout(count: int, threshold: float) -> tuple[int, int]:
    """Tables and bits: buckets of a few dozen vectors, and as many tables as
    the recall at the threshold needs."""
    bits = max(4, round(math.log2(max(count, 2))) - 4)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - RECALL) / math.log(1 - agree)), bits


class Codes:
    """Binary codes of unit vectors, and their coordinates in few bits."""

    def __init__(self, rows: np.ndarray):
        size = rows.shape[1]
        turned = rows @ rotation(size)
        above = turned > 0
        self.size = size
        self.code = self._packed(above)
        self.ones = above.sum(1)
        self.factor = np.abs(turned).sum(1) / math.sqrt(size)
        self.low = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.low) / (2 ** PLANE_BITS - 1), 1e-12)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [self._packed((levels >> b) & 1 == 1) for b in range(PLANE_BITS)]
        self.level_sum = levels.sum(1)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1).view(np.uint64)

    def highest(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The upper confidence bound of each pair's inner product, from the
        code of ``a`` and the coordinates of ``b``."""
        common = sum((np.bitwise_count(self.code[a] & plane[b]).sum(1).astype(np.int64) << i)
                     for i, plane in enumerate(self.planes))
        product = (self.low[b] * (2 * self.ones[a] - self.size)
                   + self.step[b] * (2 * common - self.level_sum[b])) / math.sqrt(self.size)
        factor = self.factor[a]
        error = np.sqrt(np.maximum(1 - factor ** 2, 0) / max(self.size - 1, 1))
        rounding = self.step[b] / 2
        return (product + CONFIDENCE * (error + rounding)) / factor


def _unit(rows: pa.ListArray) -> np.ndarray:
    whole = np.stack([np.asarray(x.values, np.float64) for x in rows])
    return whole / np.linalg.norm(whole / np.abs(whole).max(1)[:, None], axis=1)[:, None] \
        / np.abs(whole).max(1)[:, None]


def _linked(threshold: float, tables: int, bits: int):
    def one_size(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, table = np.asarray(rows["id"]), np.asarray(rows["table"])
        unit = _unit(rows["vector"].combine_chunks())
        codes, keys = Codes(unit), table_keys(unit, tables, bits)
        found = [(np.zeros(0, np.int64),) * 2]
        for a, b in links.candidates(rows):
            likely = codes.highest(a, b) >= threshold
            a, b = a[likely], b[likely]
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            found.append((a[close], b[close]))
        a, b = (np.concatenate(x) for x in zip(*found))
        if not len(a):
            return
        # A pair can share several buckets; the first table they share counts it.
        first = (keys[a] == keys[b]).argmax(1) == table[a]
        number = np.bincount(np.concatenate([a[first], b[first]]), minlength=len(ids))
        root = links.forest(a, b, len(ids))
        told = np.flatnonzero((number > 0) | (root != np.arange(len(ids))))
        yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(ids[root[told]]),
                                          pa.array(number[told])], ["a", "b", "n"])

    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        size = np.asarray(rows["size"])
        for each in np.unique(size):
            yield from one_size(rows.filter(pa.array(size == each)))
    return run


def near_duplicates(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95,
                    id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors with a cosine of at least ``threshold`` are linked, and ``n_links``
    counts a vector's links; ``component_id`` is the smallest id that links
    reach, and its vector is the one ``kept``.  Vectors that are null, zero or
    empty, or hold null or non-finite elements, have no links.  Only vectors of
    equal length are compared.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)
                        & F.exists("vector", lambda x: x != 0))
    tables, bits = layout(usable.count(), threshold)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.asarray(pa.compute.list_value_length(batch["vector"]))
            for size in np.unique(length):
                part = batch.filter(pa.array(length == size))
                keys = table_keys(_unit(part["vector"]), tables, bits)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], part["vector"], pa.array(np.full(len(keys), size), pa.int32()),
                         pa.array(np.full(len(keys), table), pa.int32()), pa.array(keys[:, table])],
                        ["id", "vector", "size", "table", "bucket"])

    place = ["size", "table", "bucket"]
    dealt = usable.mapInArrow(keyed, "id long, vector array<double>, size int, table int, bucket long")
    found = stored(spark, links.meet(links.in_tiles(dealt, place, "id"), place,
                                     _linked(threshold, tables, bits), "a long, b long, n long"),
                   "vector-links")
    grouped = links.components(spark, found.select("a", "b"))
    numbers = found.groupBy("a").agg(F.sum("n").alias("n_links"))
    return (rows.select("id").join(numbers, F.col("id") == F.col("a"), "left")
            .join(grouped, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id).eqNullSafe(F.col("component_id"))))
