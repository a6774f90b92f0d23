"""Exact top-k search by inner product over integer vectors.

Vectors are cut into segments, coarse and then fine, and each keeps only its
segments' means and deviations.  Those bound how close two vectors can be:
their squared distance is at least the sum over segments of
``length * ((mean difference)^2 + (deviation difference)^2)``, which caps
their inner product.  Candidates that cannot reach a query's k-th best score
are dropped level by level, and only the survivors' scores are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEVELS = (4, 16)            # segments, coarse to fine
SHARE_ROWS = 65_536         # vectors that a task searches at once
EXACT = 2.0 ** 52


def _summary(rows: np.ndarray, segments: int) -> np.ndarray:
    """Per segment sqrt(length) times mean and deviation; the inner product of
    two summaries is the cap of the vectors' own."""
    parts = np.array_split(rows, min(segments, max(rows.shape[1], 1)), axis=1)
    return np.concatenate([f(x, axis=1)[:, None] * x.shape[1] ** 0.5
                           for x in parts if x.shape[1] for f in (np.mean, np.std)] or
                          [np.zeros((len(rows), 1))], axis=1)


class Share:
    """The vectors of one task, ready for any number of queries."""

    def __init__(self, ids: np.ndarray, rows: list[np.ndarray]):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.rows = np.stack(rows)[order]
        self.summaries = [_summary(self.rows.astype(np.float64), x) for x in LEVELS]

    def best(self, id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties to the smaller id."""
        exact = lambda at: self._scores(at, query)
        real = query.astype(np.float64)[None]
        # Rounding may lift a true score over its computed cap by this much.
        slack = 1 + 1e-9 * float(np.abs(real).sum() * np.abs(self.rows).max(initial=0))
        left = np.flatnonzero(self.ids != id)
        least = None
        for segments, summary in zip(LEVELS, self.summaries):
            cap = (summary if len(left) == len(self.ids) else summary[left]) @ _summary(real, segments)[0]
            if least is None and len(left) > k:
                first = left[np.argpartition(-cap, k - 1)[:k]]
                least = float(min(exact(first)))
            if least is not None:
                left = left[cap >= least - slack]
        scores = exact(left)
        top = np.lexsort((self.ids[left], [-x for x in scores] if scores.dtype == object else -scores))[:k]
        return self.ids[left[top]], scores[top]

    def _scores(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        rows = self.rows[at]
        bound = float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(len(query), 1)
        if bound < EXACT:
            return (rows.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
        return rows.astype(object) @ query.astype(object)


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10,
          id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of each query's ``k`` best.

    Both tables hold whole numbers in arrays; a query is never its own
    candidate.  Vectors of different lengths are not compared.  Null vectors
    and ones with null elements take no part.  Queries are sent to every share
    of ``SHARE_ROWS`` vectors, and are searched there one by one.
    """
    shares = -(-vectors.count() // SHARE_ROWS) or 1
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    named = lambda rows: rows.select(F.col(id).cast("long").alias("id"),
                                     F.col(vector).alias("vector")).where(whole)
    dealt = named(vectors).select(F.lit(0).alias("query"), "id", "vector",
                                  F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share"))
    asked = named(queries).select(F.lit(1).alias("query"), "id", "vector",
                                  F.explode(F.sequence(*[F.lit(x).cast("long") for x in (0, shares - 1)]))
                                  .alias("share"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, rows, share = None, [], [], None
        for batch in batches:
            out = []
            for query, id, row, *now in zip(batch["query"].to_pylist(), batch["id"].to_pylist(),
                                            batch["vector"], batch["share"].to_pylist(),
                                            batch["length"].to_pylist()):
                if now != place:
                    place, ids, rows, share = now, [], [], None
                row = np.asarray(row.values)
                if not query:
                    ids.append(id)
                    rows.append(row)
                    continue
                if share is None and ids:
                    share = Share(np.array(ids), rows)
                if share:
                    out += [(id, int(i), int(s)) for i, s in zip(*share.best(id, row, k))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)],
                                                 ["query_id", "id", "score"])

    found = (dealt.union(asked).withColumn("length", F.size("vector"))
             .repartition("share", "length").sortWithinPartitions("share", "length", "query")
             .mapInArrow(run, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))
