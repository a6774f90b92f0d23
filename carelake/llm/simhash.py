"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of a
document's word shingles.  Texts that differ little get fingerprints that
differ in few bits.  To find all pairs within ``max_bits`` without comparing
everything, the 64 bits are cut into more blocks than may differ, so every
close pair agrees on some set of blocks; those sets are the join keys.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import links
from carelake.llm.store import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, signed.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    of fewer words than a shingle is one shingle; one without words has 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    plain = b" ".join(found)
    ends = np.cumsum([len(x) + 1 for x in found])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], SEED) for a, b in zip(starts, ends[words - 1:] or ends[-1:])],
                      np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), words) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())],
                                             ["id", "fingerprint"])
    kind = docs.schema[id].dataType.simpleString()
    return (docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id))


def block_keys(count: int, max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree on one.

    Cutting into more blocks makes keys longer and gives more of them.  The
    fewest blocks are taken whose keys tell ``count`` fingerprints apart; the
    pairs found are the same for any number of blocks.
    """
    for blocks in range(max_bits + 1, max_bits + 9):
        edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
        masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
        if 64 * (blocks - max_bits) / blocks >= math.log2(max(count, 2)) - 2:
            break
    return [sum(chosen) for chosen in itertools.combinations(masks, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _close_pairs(max_bits: int):
    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        prints = np.asarray(rows["fingerprint"]).view(np.uint64)
        found = [(a[close], b[close]) for a, b in links.candidates(rows)
                 if (close := np.bitwise_count(prints[a] ^ prints[b]) <= max_bits).any()]
        if found:
            left, right = (np.concatenate(x) for x in zip(*found))
            root = links.forest(left, right, len(prints))
            tied = np.flatnonzero(root != np.arange(len(prints)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[tied].view(np.int64)),
                                              pa.array(prints[root[tied]].view(np.int64))],
                                             ["a", "b"])
    return run


def group(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text",
          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links reach.  Equal
    fingerprints are compared once, whatever the number of copies.  Null and
    blank texts share the fingerprint 0 and are linked like any other.
    """
    prints = stored(spark, fingerprints(docs, id, text, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id).alias("first"))
    masks = block_keys(distinct.count(), max_bits)
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(_signed(mask)).alias("bits"))
        for i, mask in enumerate(masks)])).alias("key")).select("fingerprint", "key.*")
    tiled = links.in_tiles(keyed, ["block", "bits"], "fingerprint")
    pairs = links.meet(tiled, ["block", "bits"], _close_pairs(max_bits), "a long, b long")
    grouped = links.components(spark, pairs)
    # The smallest document of each component, then of each fingerprint in it.
    member = (distinct.join(grouped, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id, "fingerprint", "component_id")
