"""Language identification with one character model per language.

Every language gets an interpolated Kneser-Ney model of letter 4-grams,
learned from all documents labelled with it.  A text is given the language
whose model needs the fewest nats per letter.  It is rejected if even that
model needs far more than for unseen text of its language.  What that costs is
measured on labelled documents kept out of a trial fit, for each text length,
and so is the cost of the same documents read backwards, which have the right
letters in the wrong order.  The limit lies halfway between the two, and is
wider by six standard deviations of the documents of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import char_lm
from carelake.llm.store import stored
from carelake.llm.text import in_chunks

UNKNOWN = "und"
DEVIATIONS = 6.0
KEPT_OUT_SHARE = 10        # one in so many labelled documents measures the limits


@dataclass
class LanguageModels:
    """Models with the highest cost per letter that each language accepts.

    ``limits`` holds, for each label, logarithms of text lengths and the limit
    at each of them; lengths between them are interpolated.
    """

    models: char_lm.CharModels | char_lm.StoredModels
    limits: dict[str, tuple[np.ndarray, np.ndarray]]

    def limit(self, label: str, lengths: np.ndarray) -> np.ndarray:
        return np.interp(np.log2(lengths), *self.limits[label])


def _letter_costs(models: char_lm.CharModels, label: str, texts: list[str]) -> list[np.ndarray]:
    found = [char_lm.document_grams(x) for x in texts]
    distinct = pa.array(np.concatenate(found)).dictionary_encode()
    each = models.costs(label, np.asarray(distinct.dictionary))[np.asarray(distinct.indices)]
    return np.split(each, np.cumsum([len(x) for x in found])[:-1])


def _grams(texts: list[str | None]) -> np.ndarray:
    return np.concatenate([char_lm.document_grams(x) for x in texts])


def _grams_both_ways(texts: list[str]) -> np.ndarray:
    return np.concatenate([_grams(texts), _grams([x[::-1] for x in texts])])


def _beginnings(models: char_lm.CharModels, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost per letter of the first 2, 4, 8, ... letters of each text."""
    for batch in batches:
        labels, texts = np.array(batch["label"].to_pylist(), object), batch["text"].to_pylist()
        rows = []
        for label in set(labels.tolist()):
            own = [texts[i] for i in np.flatnonzero(labels == label)]
            for cost, backwards in zip(_letter_costs(models, label, own),
                                       _letter_costs(models, label, [x[::-1] for x in own])):
                sizes = 2 ** np.arange(1, int(min(len(cost), len(backwards))).bit_length())
                rows += [(label, *x) for x in zip(
                    sizes.tolist(), (np.cumsum(cost)[sizes - 1] / sizes).tolist(),
                    (np.cumsum(backwards)[sizes - 1] / sizes).tolist())]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(
                columns, (pa.string(), pa.int64(), pa.float64(), pa.float64()))],
            ["label", "size", "cost", "backwards"])


def _limits(trial: char_lm.CharModels | char_lm.StoredModels, kept_out: DataFrame,
            labels: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Limits from the ``label`` and ``text`` of documents that ``trial`` has not seen.

    A language without such documents gets the mean limits of the others; if
    there are none at all, nothing with letters is rejected.
    """
    costs = char_lm.apply(kept_out.where(F.col("label").isin(trial.labels)), trial, lambda models: models,
                          _beginnings, _grams_both_ways,
                          "label string, size long, cost double, backwards double")
    rows = (costs
            .groupBy("label", "size").agg(
                ((F.avg("cost") + F.avg("backwards")) / 2 + DEVIATIONS * F.stddev_pop("cost")).alias("limit"))
            .orderBy("size").collect())
    measured: dict[str, list] = {}
    for row in rows:
        measured.setdefault(row.label, []).append((np.log2(row.size), row.limit))
    found = {label: tuple(np.array(x).T) for label, x in measured.items()}
    sizes = np.unique([np.log2(row.size) for row in rows] or [1.0])
    others = np.mean([np.interp(sizes, *x) for x in found.values()] or [[np.inf]], 0)
    return {label: found.get(label, (sizes, others)) for label in labels}


def fit(spark: SparkSession, docs: DataFrame, text: str = "text",
        lang: str = "lang") -> LanguageModels:
    """Learn one model per value of ``lang`` from all rows that have one."""
    labelled = docs.select(F.col(lang).cast("string").alias("label"), F.col(text).alias("text")).where(
        "label is not null and text is not null")
    kept_out = F.pmod(F.xxhash64("text"), F.lit(KEPT_OUT_SHARE)) == 0
    # Counted in one pass: the first character tells the kept-out part.
    parts = stored(spark, char_lm.count_grams(
        labelled.withColumn("label", F.concat(F.when(kept_out, "1").otherwise("0"), "label")),
        label="label"), "language-grams")
    label = F.expr("substring(label, 2)").alias("label")
    trial = char_lm.fit(parts.where("label like '0%'").select(label, "gram", "n"))
    models = char_lm.fit(parts.groupBy(label, "gram").agg(F.sum("n").alias("n")))
    return LanguageModels(models, _limits(trial, labelled.where(kept_out), models.labels))


def _classify(known: LanguageModels, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels = known.models.labels
    for batch in batches:
        texts = batch["text"]
        sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_pylist()
        for part in in_chunks(sizes, char_lm.CHUNK_CHARS):
            found = [char_lm.document_grams(x) for x in texts[part.start:part.stop].to_pylist()]
            lengths = np.array([len(x) for x in found])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            distinct = pa.array(np.concatenate(found)).dictionary_encode()
            index, packed = np.asarray(distinct.indices), np.asarray(distinct.dictionary)
            cost = np.zeros((len(labels), len(found)))
            for i, label in enumerate(labels):
                each = known.models.costs(label, packed)[index]
                cost[i] = np.add.reduceat(each, starts) / lengths
            has_letters = lengths > 1
            if labels:
                best = cost.argmin(0)
                lowest = cost.min(0)
                # Posterior of the best language if all are as likely
                # beforehand and 20 letters' worth of evidence counts.
                score = 1 / np.exp(-20 * (cost - lowest)).sum(0)
                limit = np.choose(best, [known.limit(x, lengths) for x in labels])
                names = np.where(has_letters, np.array(labels, object)[best], UNKNOWN)
                rejected = ~has_letters | (lowest > limit)
            else:
                names, lowest = np.full(len(found), UNKNOWN, object), np.zeros(len(found))
                score, rejected = np.zeros(len(found)), np.ones(len(found), bool)
            yield pa.RecordBatch.from_arrays(
                [batch["id"][part.start:part.stop], pa.array(names, pa.string()),
                 pa.array(np.where(has_letters, score, 0.0)), pa.array(lowest),
                 pa.array(rejected)],
                ["id", "lang_pred", "score", "nats_per_letter", "rejected"])


def identify(spark: SparkSession, docs: DataFrame, known: LanguageModels, id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """The language of every text: ``id``, ``lang_pred``, ``score``, ``rejected``.

    A null text or one without letters is ``und`` with score 0, and rejected;
    so is every text if no language was learned.  ``rejected`` texts with
    letters still carry the closest language.  One row comes out per row.
    """
    limits = known.limits
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    out = char_lm.apply(rows, known.models, lambda models: LanguageModels(models, limits), _classify, _grams,
                        f"id {kind}, lang_pred string, score double, nats_per_letter double, rejected boolean")
    return out.withColumnRenamed("id", id)
