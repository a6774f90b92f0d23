"""Byte-level BPE encoding and decoding of a corpus.

Texts are cut into pre-tokens, and a pre-token's ids do not depend on where it
stands, so every distinct one of a page is encoded once.  Each task writes its documents
as pages: the distinct words of the page, and the documents as positions in
that list.  The words of all pages meet by their hash to be encoded, their ids
go back to the pages, and each document is put together again by position.
Only distinct words cross the network in clear, not every occurrence.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.text import LETTER, SPACE, char_classes, code_points

# The split pattern that the rank files are made for.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
PAGE_TOKENS = 1_500_000
WORD_SHARES = 64           # rows that the distinct words of a page are dealt into
KNOWN_WORDS = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a token's bytes and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def word_starts(text: str) -> np.ndarray:
    """Where the matches of ``PATTERN`` begin; they cover the text without gaps."""
    points = code_points(text)
    if not len(points):
        return np.zeros(0, np.int64)
    kind = char_classes()[points]
    new = np.ones(len(points), bool)
    new[1:] = kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or joins it if a blank.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    new[last] = True
    new[last[points[last] == ord(" ")] + 1] = False
    for at in np.flatnonzero((points == ord("'")) & new).tolist():
        ending = next((x for x in CONTRACTIONS if text.startswith(x, at + 1)), None)
        if ending:
            new[at + 1] = False
            after = at + 1 + len(ending)
            if after < len(points) and kind[after] == LETTER:
                new[after] = True
    return np.flatnonzero(new)


def words(text: str | None) -> pa.BinaryArray:
    """The pre-tokens of a text as UTF-8."""
    whole = (text or "").encode()
    starts = word_starts(text or "")
    if len(whole) != len(text or ""):
        points = code_points(text)
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
        starts = (np.cumsum(width) - width)[starts]
    edges = np.append(starts, len(whole)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                 [None, pa.py_buffer(edges), pa.py_buffer(whole)])


class WordEncoder:
    """Encodes pre-tokens, remembering the latest distinct ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @functools.cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                 special_tokens={})

    @functools.cached_property
    def encode(self):
        """The ids of a pre-token, from its bytes."""
        return functools.lru_cache(maxsize=KNOWN_WORDS)(
            lambda word: self.encoding.encode_ordinary(word.decode()))

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, encoding every distinct word of them once."""
        found = [words(x.as_py()) for x in texts]
        coded = pa.concat_arrays([*found, pa.array([], pa.binary())]).dictionary_encode()
        codes = [self.encode(x) for x in coded.dictionary.to_pylist()]
        count = np.array([len(x) for x in codes], np.int64)
        joined = np.array([x for word in codes for x in word], np.int32)
        places, edges = np.asarray(coded.indices), np.cumsum([0, *map(len, found)])
        return [spread(places[a:b], count, np.cumsum(count) - count, joined)
                for a, b in zip(edges, edges[1:])]

    def __getstate__(self):
        return {"ranks": self.ranks}


def spread(places: np.ndarray, count: np.ndarray, first: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ids of the words at ``places``, one after another.

    Word ``w`` has the ``count[w]`` ids in ``codes`` that begin at ``first[w]``.
    """
    each = count[places]
    return codes[np.repeat(first[places] - np.cumsum(each) + each, each) + np.arange(each.sum())]


def _packed(**columns) -> bytes:
    """Columns of equal length as one compressed value, for the shuffle."""
    batch = pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(value: bytes) -> pa.Table:
    return pa.ipc.open_stream(value).read_all()


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, kind))


def _pages(id_type: pa.DataType):
    """Rows of two kinds: a page's documents, and shares of its words."""
    def page(ids: list, found: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        coded = pa.concat_arrays(found).dictionary_encode()
        index = np.asarray(coded.indices).astype(np.int32)
        packed = pa.compress(index.tobytes(), "zstd", asbytes=True)
        known = coded.dictionary
        key = xxhash.xxh64_intdigest(packed + b"".join(x or b"" for x in known.buffers()[1:])) >> 1
        lengths = pa.array([[len(x) for x in found]], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([key]), pa.array([-1], pa.int32()), pa.array([ids], pa.list_(id_type)), lengths,
             pa.array([packed])], PAGE_FIELDS)
        share = np.array([xxhash.xxh32_intdigest(x) for x in known.to_pylist()], np.int64) % WORD_SHARES
        for number in np.unique(share).tolist():
            places = np.flatnonzero(share == number)
            words_here = _packed(word=known.take(pa.array(places)),
                                 step=pa.array(np.diff(places, prepend=0), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key]), pa.array([number], pa.int32()), pa.nulls(1, pa.list_(id_type)),
                 pa.nulls(1, pa.list_(pa.int32())), pa.array([words_here])], PAGE_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, size = [], [], 0
        for batch in batches:
            for id, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids.append(id)
                found.append(words(text.as_py()))
                size += len(found[-1])
                if size >= PAGE_TOKENS:
                    yield from page(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield from page(ids, found)
    return run


PAGE_FIELDS = ["page", "share", "ids", "lengths", "packed"]


def _encode_words(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, packed in zip(batch["page"], batch["packed"]):
                share = _unpacked(packed.as_buffer())
                codes = [shared.value.encode(x) for x in share["word"].to_pylist()]
                coded = pa.array([x for word in codes for x in word], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([page.as_py()]), pa.array([_packed(code=coded)]),
                     pa.array([_packed(step=share["step"].combine_chunks(),
                                       count=pa.array([len(x) for x in codes], pa.int32()))])],
                    ["page", "codes", "counts"])
    return run


def _reassemble(id_type: pa.DataType):
    def run(pages: pa.Table, coded: pa.Table) -> pa.Table:
        out = []
        shares = [_unpacked(x.as_buffer()) for x in coded["counts"]]
        joined = lambda parts: np.concatenate([np.zeros(0, np.int32), *map(np.asarray, parts)])
        places = joined(np.cumsum(np.asarray(x["step"])) for x in shares).astype(np.int64)
        counts = joined(x["count"] for x in shares)
        codes = joined(_unpacked(x.as_buffer())["code"] for x in coded["codes"])
        count, first = np.zeros((2, places.max(initial=-1) + 1), np.int64)
        count[places], first[places] = counts, np.cumsum(counts) - counts
        for page in pages.to_pylist():
            size = sum(page["lengths"])
            index = np.frombuffer(pa.decompress(page["packed"], size * 4, "zstd"), np.int32)
            if size and (not len(count) or index.max() >= len(count)):
                raise ValueError("the documents changed while they were encoded; store them first")
            edges = np.concatenate([[0], np.cumsum(page["lengths"])])
            for begin, end, id in zip(edges, edges[1:], page["ids"]):
                out.append((id, spread(index[begin:end], count, first, codes)))
        return pa.table({"id": pa.array([x for x, _ in out], id_type),
                         "tokens": _lists(np.concatenate([x for _, x in out] or [np.zeros(0)]),
                                          np.array([len(x) for _, x in out], np.int64), pa.int32())})
    return run


def encode(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``id`` and ``tokens``, the ids of each whole text without special tokens.

    Null and empty texts have no tokens.  One row comes out per row, also for
    repeated or null ids.  ``docs`` has to give the same rows in the same order
    when it is read twice, as a stored table does.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    kind, id_type = docs.schema[id].dataType.simpleString(), to_arrow_type(docs.schema[id].dataType)
    paged = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
             .mapInArrow(_pages(id_type), f"page long, share int, ids array<{kind}>, lengths array<int>, "
                         "packed binary"))
    shared = spark.sparkContext.broadcast(WordEncoder(ranks))
    coded = (paged.where("share >= 0").select("page", "share", "packed").repartition("share")
             .mapInArrow(_encode_words(shared), "page long, codes binary, counts binary"))
    pages = paged.where("share < 0").select("page", "ids", "lengths", "packed")
    return (pages.groupBy("page").cogroup(coded.groupBy("page"))
            .applyInArrow(_reassemble(id_type), f"id {kind}, tokens array<int>")
            .withColumnRenamed("id", id))


def decode(spark: SparkSession, encoded: DataFrame, ranks: dict[bytes, int],
           tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ``tokens`` stand for.

    The ids are looked up in the table of token bytes, which is as small as
    the vocabulary and sent to every task.  Null tokens give null; an id that
    the vocabulary lacks is an error.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = pa.array(shared.value, pa.binary())
        for batch in batches:
            found = []
            for ids in batch[tokens]:
                if ids.is_valid:
                    joined = token_bytes.take(ids.values).buffers()
                    found.append(joined[2].to_pybytes() if len(ids.values) else b"")
                else:
                    found.append(None)
            yield batch.append_column(into, pa.array(found, pa.binary()))

    schema = encoded.withColumn(into, F.lit(b"")).schema
    return encoded.mapInArrow(run, schema)
