"""Character language models with interpolated Kneser-Ney smoothing.

Counting runs on Spark: each task counts the letter 4-grams of its documents,
and the counts are summed per label.  Lower orders count in how many contexts
a gram occurs.  Models of up to ``BROADCAST_GRAMS`` 4-grams are arrays sorted by
gram that every task receives.  Larger ones stay in a stored table, and each
page of documents is joined with the rows that it looks up.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.store import stored
from carelake.llm.text import GRAM_BITS, grams, in_chunks, letter_stream

ORDER = 4
BROADCAST_GRAMS = 2_000_000
PAGE_CHARS = 200_000
DISCOUNT = 0.75
ALPHABET = 1 << GRAM_BITS
CHUNK_CHARS = 2_000_000
MERGE_ROWS = 1_000_000


def document_grams(text: str | None) -> np.ndarray:
    """One 4-gram for each letter and word gap, padded in front."""
    stream = letter_stream(text)
    return grams(np.concatenate([np.zeros(ORDER - 1, np.int64), stream]), ORDER)


def _summed(parts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(parts).group_by(["label", "gram"], use_threads=False)
    return table.aggregate([("n", "sum")]).rename_columns(["label", "gram", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, rows = [], 0
    for batch in batches:
        order = np.argsort(np.asarray(batch["label"].dictionary_encode().indices), kind="stable")
        batch = batch.take(pa.array(order))
        labels, texts = batch["label"].to_pylist(), batch["text"]
        sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_pylist()
        for part in in_chunks(sizes, CHUNK_CHARS):
            by_label: dict[str, list[np.ndarray]] = {}
            for label, text in zip(labels[part], texts[part.start:part.stop].to_pylist()):
                by_label.setdefault(label, []).append(document_grams(text))
            for label, found in by_label.items():
                counts = pa.array(np.concatenate(found)).value_counts()
                table = pa.table({"label": pa.array([label] * len(counts), pa.string()),
                                  "gram": counts.field("values"), "n": counts.field("counts")})
                parts.append(table)
                rows += len(table)
        if rows > MERGE_ROWS:
            parts = [_summed(parts)]
            rows = len(parts[0])
            if rows > MERGE_ROWS:
                yield from parts[0].to_batches()
                parts, rows = [], 0
    if parts:
        yield from _summed(parts).to_batches()


def count_grams(docs: DataFrame, text: str = "text", label: str | None = None) -> DataFrame:
    """``label``, ``gram``, ``n``: how often each letter 4-gram occurs.

    Rows with a null label are left out; without a label column all documents
    count together under the label ``""``.
    """
    tag = F.col(label).cast("string") if label else F.lit("")
    rows = docs.select(tag.alias("label"), F.col(text).alias("text")).where(
        "label is not null and text is not null")
    return (rows.mapInArrow(_count, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))


NO_ROWS = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0))


def _row(table: tuple[np.ndarray, ...], key: int) -> tuple[float, float]:
    keys, n, kinds = table
    at = keys.searchsorted(key)
    return (float(n[at]), float(kinds[at])) if at < len(keys) and keys[at] == key else (0.0, 0.0)


class CharModels:
    """One model for each label, all scored together."""

    def __init__(self, tables: dict[str, dict[tuple[int, str], tuple[np.ndarray, ...]]],
                 labels: list[str] | None = None):
        self.tables = tables
        self.labels = sorted(tables) if labels is None else labels

    def costs(self, label: str, packed: np.ndarray) -> np.ndarray:
        """Minus the natural log of each gram's last letter given the others."""
        chance = np.full(len(packed), 1.0 / ALPHABET)
        for order in range(1, ORDER + 1):
            gram = packed & ((1 << GRAM_BITS * order) - 1)
            count, _ = self._find(label, order, "gram", gram)
            total, kinds = self._find(label, order, "context", gram >> GRAM_BITS)
            seen = total > 0
            total = np.where(seen, total, 1.0)
            chance = np.where(seen, np.maximum(count - DISCOUNT, 0) / total
                              + DISCOUNT * kinds / total * chance, chance)
        return -np.log(chance)

    def _find(self, label, order, kind, gram):
        keys, n, kinds = self.tables.get(label, {}).get((order, kind), NO_ROWS)
        if not len(keys):
            return np.zeros(len(gram)), np.zeros(len(gram))
        at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
        found = keys[at] == gram
        return np.where(found, n[at], 0.0), np.where(found, kinds[at], 0.0)

    @functools.cached_property
    def cost(self):
        """``costs`` for a label and a single gram, for decoders that walk
        letter by letter.  The latest results are remembered with the models."""
        return functools.lru_cache(maxsize=1 << 17)(self._cost)

    def _cost(self, label: str, packed: int) -> float:
        tables, chance = self.tables.get(label, {}), 1.0 / ALPHABET
        for order in range(1, ORDER + 1):
            gram = packed & ((1 << GRAM_BITS * order) - 1)
            total, kinds = _row(tables.get((order, "context"), NO_ROWS), gram >> GRAM_BITS)
            if total:
                count, _ = _row(tables.get((order, "gram"), NO_ROWS), gram)
                chance = (max(count - DISCOUNT, 0) + DISCOUNT * kinds * chance) / total
        return -math.log(chance)

    def __getstate__(self):
        return {"tables": self.tables, "labels": self.labels}


@dataclass
class StoredModels:
    """Models too large for every task: a stored table of all their rows."""

    rows: DataFrame
    labels: list[str]


def _ending(order: int) -> Column:
    return F.col("gram").bitwiseAND((1 << GRAM_BITS * order) - 1)


def _models(rows: pa.Table, labels: list[str] | None = None) -> CharModels:
    found = rows.to_pandas(strings_to_categorical=True)
    tables: dict[str, dict] = {}
    for (label, order, kind), part in found.groupby(["label", "order", "kind"], observed=True):
        part = part.sort_values("key")
        tables.setdefault(label, {})[int(order), kind] = tuple(
            part[c].to_numpy() for c in ("key", "n", "kinds"))
    return CharModels(tables, labels)


def fit(counts: DataFrame) -> CharModels | StoredModels:
    """Kneser-Ney models from ``count_grams`` rows, which should be stored.

    The driver receives them only if there are at most ``BROADCAST_GRAMS`` rows.
    """
    # A shorter gram counts the different letters that come before it.
    lower = (counts.select("label", F.explode(F.array(*[
                F.struct(F.lit(order).alias("order"), _ending(order).alias("gram"),
                         _ending(order + 1).alias("longer")) for order in range(1, ORDER)])).alias("x"))
             .select("label", "x.*").distinct()
             .groupBy("label", "order", "gram").agg(F.count("*").alias("n")))
    rows = (counts.select("label", F.lit(ORDER).alias("order"), "gram", "n").unionByName(lower)
            .select("label", "order", "n", F.explode(F.create_map(
                F.lit("gram"), F.col("gram"),
                F.lit("context"), F.shiftright("gram", GRAM_BITS))).alias("kind", "key"))
            .groupBy("label", "order", "kind", "key")
            .agg(F.sum("n").cast("double").alias("n"), F.count("*").cast("double").alias("kinds")))
    if counts.count() <= BROADCAST_GRAMS:
        return _models(rows.toArrow())
    rows = stored(counts.sparkSession, rows, "letter-models")
    return StoredModels(rows, sorted(x.label for x in rows.select("label").distinct().collect()))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number pages of neighbouring rows with about ``PAGE_CHARS`` characters."""
    page, filled = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        pages = []
        for size in pa.compute.fill_null(pa.compute.utf8_length(batch["text"]), 0).to_pylist():
            if filled and filled + size > PAGE_CHARS:
                page, filled = page + 1, 0
            filled += size + 1
            pages.append(page)
        yield batch.append_column("page", pa.array(pages, pa.int64()))


def _lookups(needed: Callable[[list[str | None]], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, texts = np.asarray(batch["page"]), batch["text"]
            for page in np.unique(pages).tolist():
                found = np.unique(needed(texts.take(pa.array(np.flatnonzero(pages == page))).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), page)), pa.array(found, pa.int64())], ["page", "gram"])
    return run


def apply(rows: DataFrame, models: CharModels | StoredModels, build: Callable, run: Callable,
          needed: Callable[[list[str | None]], np.ndarray], schema: str) -> DataFrame:
    """What ``run(build(models), batches)`` yields for all rows, which have a ``text``.

    ``needed`` gives the 4-grams whose costs ``run`` asks for on some texts.
    Models in a stored table are cut down to these, page by page.
    """
    spark = rows.sparkSession
    if isinstance(models, CharModels):
        shared = spark.sparkContext.broadcast(build(models))
        return rows.mapInArrow(lambda batches: run(shared.value, batches), schema)
    labels = models.labels
    paged = stored(spark, rows.mapInArrow(_deal, rows.withColumn("page", F.lit(0).cast("long")).schema),
                   "letter-pages")
    keys = (paged.select("page", "text").mapInArrow(_lookups(needed), "page long, gram long")
            .select("page", F.explode(F.array(*[
                F.struct(F.lit(order).alias("order"), F.lit(kind).alias("kind"), key.alias("key"))
                for order in range(1, ORDER + 1)
                for kind, key in (("gram", _ending(order)),
                                  ("context", F.shiftright(_ending(order), GRAM_BITS)))])).alias("x"))
            .select("page", "x.*").distinct())
    found = keys.join(models.rows, ["order", "kind", "key"])

    def run_page(page: pa.Table, found: pa.Table) -> pa.Table:
        batches = page.drop_columns(["page"]).combine_chunks().to_batches()
        return pa.Table.from_batches(run(build(_models(found, labels)), iter(batches)))

    return paged.groupBy("page").cogroup(found.groupBy("page")).applyInArrow(run_page, schema)
