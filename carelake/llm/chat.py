"""Chat transcripts for training, without the snapshots that grew into them.

A logged conversation is often saved again after every turn, so the log holds
it many times, each a prefix of the next.  Every turn gets a hash of all turns
up to it; a conversation whose last hash appears inside a longer one is a
snapshot and is left out, and of equal conversations one stays.  What remains
is rendered with role marks.

Hashes are sums over turns, so a long conversation is summed in blocks and
never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.store import stored

BLOCK_TURNS = 1000
MODULUS = (1 << 61) - 1


def prefixes(turns: DataFrame) -> DataFrame:
    """Add ``position``, from 1 within the conversation, and ``h1`` and ``h2``,
    hashes of all its turns up to this one.

    Turns are ordered by number, ties by role and text, nulls first.  A block
    holds the turns whose numbers share their thousand.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 40)).cast("long")
    dealt = turns.withColumn("block", block)
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    own = Window.partitionBy("conv_id", "block").orderBy(*order)
    counts = dealt.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("conv_id").alias("c"), F.col("block").alias("b"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))
    placed = (dealt.withColumn("position", F.row_number().over(own)).join(counts, same)
              .withColumn("position", F.col("position") + F.col("before")).drop("before", "c", "b"))
    hashed = placed
    for name in ("h1", "h2"):
        hashed = hashed.withColumn(name, F.pmod(F.xxhash64(
            F.lit(name), "position", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))),
            F.lit(MODULUS)).cast("decimal(38,0)"))
    sums = hashed.groupBy("conv_id", "block").agg(F.sum("h1").alias("s1"), F.sum("h2").alias("s2"))
    sums = sums.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), *[
        F.coalesce(F.sum(s).over(earlier.partitionBy("conv_id")), F.lit(0)).alias(s) for s in ("s1", "s2")])
    running = Window.partitionBy("conv_id", "block").orderBy("position")
    joined = hashed.join(sums, same)
    for name, past in (("h1", "s1"), ("h2", "s2")):
        joined = joined.withColumn(name, ((F.sum(name).over(running) + F.col(past)) % MODULUS).cast("long"))
    return joined.drop("s1", "s2", "c", "b")


def maximal(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The turns, with ``position`` and ``block``, of the conversations to keep.

    A conversation goes if another one begins with all of its turns, or has
    the same turns and a smaller ``conv_id``.  Only role and text count; turn
    numbers only order.  A null ``conv_id`` is one conversation.
    """
    hashed = stored(spark, prefixes(turns.select("conv_id", "turn", "role", "text")), "chat-turns")
    last = hashed.groupBy("conv_id").agg(F.max(F.struct("position", "h1", "h2")).alias("end")).select(
        "conv_id", "end.*")
    # Copies first: one conversation for each last hash is left to compare.
    whole = last.groupBy("position", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    length = last.select(F.col("conv_id").alias("c"), F.col("position").alias("length"))
    candidates = whole.select(F.col("conv_id").alias("w"))
    inner = (hashed.join(candidates, F.col("conv_id").eqNullSafe(F.col("w")), "left_semi")
             .join(length, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("position") < F.col("length")))
             .select("position", "h1", "h2").distinct())
    kept = whole.join(inner, ["position", "h1", "h2"], "left_anti").select(F.col("conv_id").alias("k"))
    return hashed.join(kept, F.col("conv_id").eqNullSafe(F.col("k")), "left_semi").drop("h1", "h2")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``turns`` and ``text``: marked-up transcripts.

    Each turn becomes ``<|role|>``, a line break, its text and ``<|end|>``.  A
    transcript comes in parts of up to a thousand turn numbers, numbered from
    0, so that endless conversations stay readable; most have one part.  A null
    role is ``unknown`` and a null text empty.
    """
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce("text", F.lit("")), F.lit("<|end|>"))
    parts = turns.groupBy("conv_id", "block").agg(
        F.count("*").alias("turns"), F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
        .alias("lines"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("block")) - 1
    return parts.select("conv_id", number.alias("part"), "turns",
                        F.array_join(F.col("lines.line"), "\n").alias("text"))
