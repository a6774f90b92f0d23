"""Token ids in training order, in binary files that can be read from any point.

The corpus becomes one stream of token ids, documents parted by an end mark,
and the stream is cut into sequences of equal length.  A keyed Feistel
permutation gives every sequence a place in a random order without a sort of
random numbers or a table of places; places outside the range are permuted
again until they fall inside.  Ranges of places become files, each a plain
array of sequences in order.  Sequence ``slot`` of the training order is at
``(slot - first slot of its file) * sequence bytes``, so a stopped training
run resumes by seeking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.bpe import WordEncoder
from carelake.llm.store import stored
from carelake.llm.text import in_chunks
from carelake.session import fresh_dir

SEQUENCE_TOKENS = 2048
TASK_BITS = 24             # sequences that one task may make, as a power of two
CHUNK_BYTES = 4_000_000    # text that is encoded at once
FEISTEL_ROUNDS = 6
MIXER = np.uint64(0x9E3779B97F4A7C15)


def permute(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``range(size)``, applied to ``places``."""
    half = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
    mask = np.uint64((1 << int(half)) - 1)
    out = places.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for turn in range(FEISTEL_ROUNDS):
            mixed = (right + np.uint64((key * 1_000_003 + turn) % (1 << 63))) * MIXER
            mixed ^= mixed >> np.uint64(29)
            mixed *= MIXER
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[outside] = left << half | right
        outside = out >= size
    return out.astype(np.int64)


class Stream:
    """Documents joined to one stream of tokens and cut into sequences."""

    def __init__(self, length: int, end: int):
        self.length, self.end = length, end
        self.tokens, self.ids, self.starts, self.size = [], [], [], 0

    def add(self, id, tokens: np.ndarray) -> None:
        self.ids.append(id)
        self.starts.append(self.size)
        self.tokens.append(np.append(tokens, self.end).astype("<u2"))
        self.size += len(self.tokens[-1])

    def cut(self, last: bool = False) -> tuple[np.ndarray, list[list], np.ndarray]:
        """The whole sequences so far, the ids of the documents in each, and
        their numbers of tokens; the last one is padded with end marks."""
        count = -(-self.size // self.length) if last else self.size // self.length
        stream = np.concatenate([*self.tokens, np.zeros(0, "<u2")])
        used = min(self.size, count * self.length)
        out = np.full(count * self.length, self.end, "<u2")
        out[:used] = stream[:used]
        edges = np.arange(count) * self.length
        starts = np.array(self.starts, np.int64)
        begin = np.searchsorted(starts, edges, "right") - 1
        stop = np.searchsorted(starts, edges + self.length, "left")
        ids = [self.ids[a:b] for a, b in zip(begin, stop)]
        sizes = np.minimum(self.size - edges, self.length)
        # A document that goes on in the next sequence is kept with its rest.
        keep = int(np.searchsorted(starts, used, "right")) - 1 if used < self.size else len(starts)
        self.ids, self.starts = self.ids[keep:], np.maximum(starts[keep:] - used, 0).tolist()
        self.tokens, self.size = [stream[used:]], self.size - used
        return out.reshape(count, self.length), ids, sizes


def _sequences(shared, size: int, files: int, length: int, end: int, key: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << TASK_BITS
        limit = number + (1 << TASK_BITS)
        stream = Stream(length, end)

        def made(last: bool) -> pa.RecordBatch:
            nonlocal number
            tokens, ids, sizes = stream.cut(last)
            if number + len(tokens) > limit:
                raise ValueError("a task has too many sequences; use more partitions")
            place = permute(np.arange(number, number + len(tokens)), size, key)
            number += len(tokens)
            return pa.RecordBatch.from_arrays(
                [pa.array(place // -(-size // files), pa.int32()), pa.array(place),
                 pa.array(ids, pa.list_(id_type)), pa.array(sizes, pa.int32()),
                 pa.array([x.tobytes() for x in tokens], pa.binary())],
                ["file", "place", "ids", "n_tokens", "tokens"])

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            for part in in_chunks(sizes, CHUNK_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                for id, tokens in zip(rows["id"].to_pylist(), shared.value.encode_all(rows["text"])):
                    stream.add(id, tokens)
                yield made(last=False)
        yield made(last=True)
    return run


def file_name(number: int) -> str:
    return f"tokens-{number:05d}.bin"


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        number = out = None
        attempt = f".{TaskContext.get().taskAttemptId()}"

        def finish() -> None:
            # Readers see a file only when it is whole, also after a retry.
            if out is not None:
                out.close()
                store.move(f"{root}/{file_name(number)}{attempt}", f"{root}/{file_name(number)}")

        for batch in batches:
            ordinals = []
            for file, tokens in zip(batch["file"].to_pylist(), batch["tokens"]):
                if file != number:
                    finish()
                    number, ordinal = file, 0
                    out = store.open_output_stream(f"{root}/{file_name(number)}{attempt}")
                out.write(tokens.as_buffer())
                ordinals.append(ordinal)
                ordinal += 1
            yield pa.RecordBatch.from_arrays(
                [batch["file"], pa.array(ordinals, pa.int64()), batch["ids"], batch["n_tokens"]],
                ["file", "ordinal", "ids", "n_tokens"])
        finish()
    return run


def materialise(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], key: int = 1,
                folder: str | None = None, files: int | None = None,
                length: int = SEQUENCE_TOKENS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the training files and return one row for each sequence.

    ``slot`` is the place in training order, gapless from 0; ``path`` and
    ``offset`` say where its ``length`` little-endian 16-bit ids begin, and
    ``ids`` lists the documents it holds parts of.  The id after the
    vocabulary's last marks the end of a document and pads the last sequence of
    each task.  Null and empty texts leave just their end mark.  The files go
    to ``folder``, by default a new one below the shared folder.
    """
    end = max(ranks.values(), default=-1) + 1
    if end >= 1 << 16:
        raise ValueError("the files hold 16-bit ids; the vocabulary is larger")
    from pyspark.sql.pandas.types import to_arrow_type
    kind, id_type = docs.schema[id].dataType.simpleString(), to_arrow_type(docs.schema[id].dataType)
    folder = folder or fresh_dir(spark, "tokens").replace("file:/", "file:///", 1).replace("////", "//")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    size = max(rows.rdd.getNumPartitions(), 1) << TASK_BITS
    shared = spark.sparkContext.broadcast(WordEncoder(ranks))
    written = stored(spark, rows.mapInArrow(
        _sequences(shared, size, files, length, end, key, id_type),
        f"file int, place long, ids array<{kind}>, n_tokens int, tokens binary")
        .repartition("file").sortWithinPartitions("file", "place")
        .mapInArrow(_write(folder), f"file int, ordinal long, ids array<{kind}>, n_tokens int"),
        "token-sequences")
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    first = (written.groupBy("file").agg(F.count("*").alias("n"))      # one row for each file
             .select("file", F.coalesce(before, F.lit(0)).alias("first")))
    return (written.join(F.broadcast(first), "file")
            .select((F.col("first") + F.col("ordinal")).alias("slot"),
                    F.format_string(f"{folder}/tokens-%05d.bin", "file").alias("path"),
                    (F.col("ordinal") * length * 2).alias("offset"), "n_tokens", "ids"))
