"""Mixing documents to target token weights of soft domains.

Only some documents carry a domain label, so a classifier learned from the
labelled ones gives every document a probability for each domain.  A document
then counts towards a domain's tokens by that probability.  Projected
gradient steps fit a rate for each document, the expected number of copies,
so that the domains' token totals meet the targets in the least-squares sense.

The classifier is naive Bayes over binned features of the text's shape.  All
of it runs as DataFrame operations.  A document's rate depends only on its
bins, of which there are at most 65,536 combinations, so the mix is applied by
a broadcast join without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.store import stored

BINS = 16
FEATURES = 4
ROUNDS = 40
TOLERANCE = 1e-3
SMOOTHING = 1.0


def _bin(share: Column) -> Column:
    """Shares from 0 to 1 on a scale that is fine near 0."""
    return F.least(F.floor(F.sqrt(F.greatest(share, F.lit(0.0))) * BINS), F.lit(BINS - 1)).cast("int")


def shaped(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``_shape``, the bins of their features as one number,
    and ``_tokens``, stored so that texts are examined once.

    The features are the shares of capitals A-Z, of ASCII signs and digits,
    and of repeated words, and the number of words by length.  Tokens are
    words parted by blanks.  Null and empty texts have no tokens.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    length, count = F.greatest(F.length(whole), F.lit(1)), F.size("_words")
    left = lambda signs: F.length(F.regexp_replace(whole, f"[^{signs}]+", "")) / length
    bins = [_bin(left("A-Z")), _bin(left(r"!-@\[-`{-~")),
            _bin(1 - F.size(F.array_distinct("_words")) / count), _bin(count / length)]
    return stored(spark, docs.withColumn("_words", F.split(whole, " "))
                  .withColumn("_shape", sum(b * BINS ** i for i, b in enumerate(bins)).cast("int"))
                  .withColumn("_tokens", F.when(whole == "", 0).otherwise(count).cast("long"))
                  .drop("_words"), "text-shapes")


def _feature_bin(shape: Column, feature: int) -> Column:
    return F.floor(shape / BINS ** feature).cast("int") % BINS


def _posteriors(prior: list[float], evidence: list[list[list[float]]]) -> Column:
    """The probability of each domain for ``_shape``, as an array.

    ``evidence`` holds log-likelihoods by feature, bin and domain.
    """
    logs = _doubles(prior)
    for i, by_bin in enumerate(evidence):
        found = F.element_at(F.array(*map(_doubles, by_bin)), _feature_bin(F.col("_shape"), i) + 1)
        logs = F.zip_with(logs, found, lambda a, b: a + b)
    likely = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(likely, lambda x: x / F.aggregate(likely, F.lit(0.0), lambda a, b: a + b))


def _rate(steps: list[list[float]], least_rate: float) -> Column:
    """The rate for the posteriors ``p`` after all gradient steps, each
    projected to at least ``least_rate``."""
    if not steps:
        return F.lit(max(1.0, least_rate))
    return F.aggregate(
        F.array(*map(_doubles, steps)), F.lit(1.0),
        lambda rate, step: F.greatest(F.lit(float(least_rate)), rate - F.aggregate(
            F.zip_with("p", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)))


def _doubles(values) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float],
        id: str = "doc_id", label: str = "quality", least_rate: float = 0.0) -> DataFrame:
    """The rate of each text shape in a mix with the ``targets``' token shares.

    ``docs`` come from ``shaped``.  ``labels`` gives the domain, ``label``, of
    some documents by ``id``; the keys of ``targets`` are its values as text.
    With ``least_rate`` 0 the total number of tokens stays; with a higher one
    it becomes as large as it must be for every domain to keep that multiple
    of its tokens.  Without tokens in every domain all rates are 1.
    """
    domains = sorted(targets)
    shapes = docs.select(F.col(id).alias("id"), "_shape", "_tokens")
    named = labels.select(F.col(id).alias("id"), F.col(label).cast("string").alias("domain"))
    counts = (shapes.join(named.where(F.col("domain").isin(domains)), "id")
              .select("domain", F.posexplode(F.array(*[
                  _feature_bin(F.col("_shape"), i) for i in range(FEATURES)])).alias("feature", "bin"))
              .groupBy("domain", "feature", "bin").count().collect())
    seen = {(r.feature, r.bin, r.domain): r["count"] for r in counts}
    total = {d: sum(n for (f, _, x), n in seen.items() if f == 0 and x == d) for d in domains}
    everything = sum(total.values())
    prior, evidence = [math.log((total[d] + SMOOTHING) / (everything + SMOOTHING * len(domains)))
                       for d in domains], []
    for feature in range(FEATURES):
        evidence.append([[math.log((seen.get((feature, b, d), 0) + SMOOTHING)
                                   / (total[d] + SMOOTHING * BINS)) for d in domains]
                         for b in range(BINS)])

    # Documents of one shape have one rate, so the steps run over shapes.
    cells = stored(spark, shapes.groupBy("_shape").agg(F.sum("_tokens").alias("tokens"))
                   .select("_shape", "tokens", _posteriors(prior, evidence).alias("p")), "shape-tokens")

    def totals(rate: Column) -> list[float]:
        row = cells.select("tokens", "p", rate.alias("rate")).agg(*[
            F.sum(F.col("tokens") * F.col("rate") * F.element_at("p", k + 1))
            for k in range(len(domains))]).first()
        return [x or 0.0 for x in row]

    start, steps = totals(F.lit(1.0)), []
    share = [targets[d] / sum(targets.values()) for d in domains]
    budget = max(sum(start) if not least_rate else 0.0,
                 *(least_rate * n / x for n, x in zip(start, share) if x))
    now, before = start, None
    while all(start) and len(steps) < ROUNDS and (before is None or max(
            abs(a - b) / s for a, b, s in zip(now, before, start)) > TOLERANCE):
        # The step of each domain is scaled by its tokens; posteriors add up to
        # 1, so a step of this length never raises the squared error.
        steps.append([(n - budget * x) / s for n, x, s in zip(now, share, start)])
        before, now = now, totals(_rate(steps, least_rate))
    return stored(spark, cells.select("_shape", _rate(steps, least_rate).alias("rate")), "mixing-rates")


def rates(docs: DataFrame, fitted: DataFrame, id: str = "doc_id") -> DataFrame:
    """Add ``rate`` and ``copies``, whole numbers whose mean is the rate.

    ``docs`` come from ``shaped``.  The fraction of a rate is decided by a hash
    of the id, so a rerun gives the same copies.  Null ids count as one id.
    """
    chance = F.pmod(F.xxhash64(F.col(id), F.lit("mixing")), F.lit(1 << 30)) / (1 << 30)
    return (docs.join(F.broadcast(fitted), "_shape", "left")
            .withColumn("rate", F.coalesce("rate", F.lit(1.0)))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))


def mixed(docs: DataFrame, fitted: DataFrame, id: str = "doc_id") -> DataFrame:
    """The documents, each repeated ``copies`` times, with their own columns."""
    own = [c for c in docs.columns if c not in ("_shape", "_tokens")]
    return (rates(docs.select(*own, "_shape"), fitted, id)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*own))
