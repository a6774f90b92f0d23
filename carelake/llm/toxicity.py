"""Toxicity scores that see through disguised spelling.

A noisy channel is assumed to have turned plain words into leetspeak
("1d10t"), spaced-out letters ("i d i o t") or stretched ones ("idiooot").
Every such passage becomes a lattice of possible plain letters, and a Viterbi
search picks the reading that a character model of the whole corpus finds most
likely.  The restored text is scored by its words: each has a log-odds weight
learned from labelled documents, lowered by its uncertainty, and the strongest
few give a document's evidence, which a logistic curve turns into a
probability.  Words are runs of letters, so in scripts without blanks only
whole phrases can be learned.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import char_lm
from carelake.llm.store import stored
from carelake.llm.text import GRAM_BITS, LETTER, char_classes, code_points, letter_units

# Letters that a symbol or digit can stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
        "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
        "(": "c", "*": ""}
IS_LEET = np.zeros(0x110000, bool)
IS_LEET[[ord(x) for x in LEET]] = True

# Single letters, or symbols for them, kept apart; then whole words.
SEPARATORS = " ._*-"
DISGUISED = re.compile(r"(?<!\w)[\w@$!|+€(](?:[ ._*\-][\w@$!|+€(](?!\w)){2,}|\S+")

# Nats that the channel charges for replacing a symbol, dropping a character,
# keeping a symbol as a gap between words, and joining two characters that are
# kept apart like all others of their passage.
REPLACE, DROP, GAP, JOIN = 0.5, 2.0, 3.0, 0.5

WORD = re.compile(r"[^\W\d_]+")
STRONGEST = 3
MARGIN = 1.5               # standard errors by which a weight is lowered
MAX_LABELLED = 50_000      # labelled documents that the weights are learned from
CALIBRATION_SHARE = 5      # one in so many of them fits the logistic curve instead
SMOOTHING = 0.5


def _disguises(text: str) -> np.ndarray:
    """Where a letter touches a symbol that can stand for one, comes three
    times in a row, or stands alone like the next two do; there, symbols count
    as letters."""
    points = code_points(f"  {text}  ")
    letter = char_classes()[points] == LETTER
    symbol = IS_LEET[points]
    found = np.zeros(len(points), bool)
    found[1:] = letter[1:] & symbol[:-1]
    found[:-1] |= letter[:-1] & symbol[1:]
    found[2:] |= letter[2:] & (points[2:] == points[1:-1]) & (points[2:] == points[:-2])
    sign = letter | symbol
    alone = sign.copy()
    alone[1:] &= ~sign[:-1]
    alone[:-1] &= ~sign[1:]
    found[:-4] |= alone[:-4] & alone[2:-2] & alone[4:]
    return np.flatnonzero(found) - 2


@functools.lru_cache(maxsize=1 << 12)
def _units(letter: str) -> tuple[int, ...]:
    return (0,) if letter == " " else tuple(letter_units(code_points(letter)).tolist())


class Restorer:
    """Replaces disguised passages by their most likely plain reading."""

    def __init__(self, models: char_lm.CharModels | char_lm.StoredModels):
        self.models = models

    def restore(self, text: str) -> str:
        """The text with its disguised passages replaced."""
        marked = _disguises(text)
        if not len(marked):
            return text
        parts, done, marks = [], 0, iter(marked.tolist())
        at = next(marks)
        for word in DISGUISED.finditer(text):
            start, end = word.span()
            if at >= end:
                continue
            parts += text[done:start], self.decode(word.group())
            done = end
            at = next((x for x in marks if x >= end), None)
            if at is None:
                break
        return "".join(parts) + text[done:]

    @functools.cached_property
    def decode(self):
        """The most likely plain reading of a passage; the latest are remembered."""
        return functools.lru_cache(maxsize=1 << 16)(self._decode)

    def _decode(self, passage: str) -> str:
        """Viterbi over the last letters kept: state -> (cost, letters so far),
        the letters as links to the ones before, which readings share."""
        if not self.models.labels:
            return passage
        label, mask = self.models.labels[0], (1 << GRAM_BITS * (char_lm.ORDER - 1)) - 1
        states = {0: (0.0, None)}
        before = ""
        apart = len(passage) > 4 and all(x in SEPARATORS for x in passage[1::2])
        for place, char in enumerate(passage + " "):
            edits = [(char, 0.0)] if char.isalpha() or char == " " else [(" ", GAP)]
            edits += [(letter, REPLACE) for letter in LEET.get(char, "")]
            if not char.isalpha() or char == before:
                price = JOIN if apart and place % 2 and place < len(passage) else DROP
                edits.append(("", price if char != before else 0.0))
            before, following = char, {}
            for state, (cost, done) in states.items():
                for letter, price in edits:
                    after, total, link = state, cost + price, done
                    if letter and (letter != " " or state & ((1 << GRAM_BITS) - 1)):
                        for unit in _units(letter):
                            gram = after << GRAM_BITS | unit
                            after, total = gram & mask, total + self.models.cost(label, gram)
                        link = done, letter
                    elif letter:
                        link = done, letter         # gaps do not add up
                    if after not in following or total < following[after][0]:
                        following[after] = total, link
            states = following
        link, letters = min(states.values(), key=lambda x: x[0])[1], []
        while link:
            link, letter = link
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def __getstate__(self):
        return {"models": self.models}


class _Lookups:
    """Stands in for the models to note which grams the decoder asks for."""

    labels = [""]

    def __init__(self):
        self.grams: set[int] = set()

    def cost(self, label: str, gram: int) -> float:
        self.grams.add(gram)
        return 0.0


def _grams(texts: list[str | None]) -> np.ndarray:
    """All grams that restoring the texts can look up."""
    asked = _Lookups()
    restorer = Restorer(asked)
    for text in texts:
        restorer.restore((text or "").lower())
    return np.array(sorted(asked.grams), np.int64)


@dataclass
class ToxicityModel:
    """Positive weights of words, and the curve over evidence."""

    restorer: Restorer
    weights: dict[str, float]
    slope: float = 0.0
    offset: float = -10.0

    def evidence(self, text: str | None) -> float:
        """Mean weight of the strongest distinct words; absent ones count 0."""
        found = self.weights.keys() & set(WORD.findall(self.restorer.restore((text or "").lower())))
        return sum(sorted(map(self.weights.get, found))[-STRONGEST:]) / STRONGEST

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def _word_counts(restorer: Restorer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word occurs, by label."""
    for batch in batches:
        found = Counter((label, word) for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist())
                        for word in set(WORD.findall(restorer.restore(text.lower()))))
        labels, words = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.int32()), pa.array(words, pa.string()), pa.array(list(found.values()), pa.int64())],
            ["label", "word", "n"])


def _evidence(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.evidence(x) for x in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.float64())],
                                         ["id", "evidence"])


def _apply(rows: DataFrame, model: ToxicityModel, run, schema: str) -> DataFrame:
    """``run`` with the model on all rows, wherever its spelling model is kept."""
    rest = replace(model, restorer=None)
    return char_lm.apply(rows, model.restorer.models, lambda models: replace(rest, restorer=Restorer(models)),
                         run, _grams, schema)


def _fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small
    ridge that keeps separable classes finite."""
    x = np.stack([evidence, np.ones(len(evidence))], 1)
    fitted, ridge = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (label - p) - ridge @ fitted)
        fitted += step
        if np.abs(step).max() < 1e-8:
            break
    return float(fitted[0]), float(fitted[1])


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, id: str = "doc_id",
        text: str = "text", label: str = "toxic",
        max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``id``, ``label`` 0 or 1) and the texts in ``docs``.

    The spelling model counts all documents.  The weights use at most
    ``max_labelled`` labelled documents, picked by a hash of their id; equal
    texts count once.  Without labels of both kinds every score is near 0.
    """
    restorer = Restorer(char_lm.fit(stored(spark, char_lm.count_grams(docs, text), "letter-grams")))
    picked = (labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    rows = (docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text is not null")
            .join(F.broadcast(picked), "id")
            .withColumn("hash", F.xxhash64("text")).dropDuplicates(["hash"]))
    calibration = F.pmod("hash", F.lit(CALIBRATION_SHARE)) == 0
    counts = (char_lm.apply(rows.where(~calibration).select("text", "label"), restorer.models, Restorer,
                            _word_counts, _grams, "label int, word string, n long")
              .groupBy("word").agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))
              .where("toxic > 0").toArrow().to_pandas())
    sizes = rows.where(~calibration).groupBy("label").count().toPandas().set_index("label")["count"]
    toxic, clean = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    if not toxic or not clean:
        return ToxicityModel(restorer, {})
    share = toxic / (toxic + clean)
    weights = (np.log((counts["toxic"] + SMOOTHING * share) / (toxic + SMOOTHING))
               - np.log((counts["clean"] + SMOOTHING * (1 - share)) / (clean + SMOOTHING))
               - MARGIN * np.sqrt(1 / (counts["toxic"] + SMOOTHING) + 1 / (counts["clean"] + SMOOTHING)))
    model = ToxicityModel(restorer, {word: x for word, x in zip(counts["word"], weights) if x > 0})
    held = (_apply(rows.where(calibration).select("id", "text"), model, _evidence,
                   f"id {docs.schema[id].dataType.simpleString()}, evidence double")
            .join(F.broadcast(picked), "id").select("evidence", "label").toPandas())
    if held["label"].nunique() == 2:
        model.slope, model.offset = _fit_curve(held["evidence"].to_numpy(), held["label"].to_numpy())
    else:
        model.slope, model.offset = 2.0, -2.0 * np.log(toxic + clean) / 2
    return model


def score(spark: SparkSession, docs: DataFrame, model: ToxicityModel, id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``id``, ``score`` from 0 to 1 and ``predicted`` for every document.

    Null and empty texts have no evidence and get the lowest score.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(model, batches):
        for batch in _evidence(model, batches):
            chance = model.probability(np.asarray(batch["evidence"]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                ["id", "score", "predicted"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return (_apply(rows, model, run, f"id {kind}, score double, predicted int")
            .withColumnRenamed("id", id))
