"""The operators applied to a tables folder.

Every function takes ``(spark, tables_dir)`` and returns one row per document
or vector, with digests in place of long results.  Models learn from the
documents whose id falls into four of five hash folds; ``held_out`` marks the
fifth, on which their accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (bpe, chat, language, mixing, pii, search, sharding, simhash, token_files,
                          toxicity, vectors)
from carelake.sources.tables import read_table

FOLDS = 5
VOCABULARY = "byte_bpe_50k.tiktoken"

# Token shares of tidy and of noisy text in a mix, by the quality label.
QUALITY_TARGETS = {"1": 0.85, "0": 0.15}


def held_out(id: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % FOLDS == 0


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def byte_pair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = vocabulary()
    encoded = bpe.encode(spark, read_table(spark, tables_dir, "documents"), ranks)
    return bpe.decode(spark, encoded, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is labelled toxic."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    model = toxicity.fit(spark, docs.select("doc_id", "text"), labels)
    return toxicity.score(spark, docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document."""
    docs = read_table(spark, tables_dir, "documents")
    known = language.fit(spark, docs.where(~held_out()))
    return language.identify(spark, docs, known).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to repeat each document so that tidy text has its target share
    of all tokens; nothing is left out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    shaped = mixing.shaped(spark, docs).drop("text")
    fitted = mixing.fit(spark, shaped, read_table(spark, tables_dir, "labels"), QUALITY_TARGETS,
                        least_rate=1.0)
    return mixing.rates(shaped, fitted).select("doc_id", F.col("_tokens").alias("tokens"),
                                               "rate", "copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    grouped = simhash.group(spark, read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others,
    with components in 1024ths."""
    found = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = found.where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return search.top_k(spark, scaled, scaled.where(F.col("vec_id") % 100 == 0))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign(spark, rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return vectors.near_duplicates(spark, read_table(spark, tables_dir, "embeddings"))


def training_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each training sequence lies, and which documents it holds."""
    return token_files.materialise(spark, read_table(spark, tables_dir, "documents"), vocabulary()) \
        .withColumnRenamed("ids", "doc_ids")


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversations that are no snapshot of a longer one, rendered."""
    return chat.render(chat.maximal(spark, read_table(spark, tables_dir, "conversations")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document, counted by kind and listed by position.

    The counts and ``base_sha256`` cover the plain patterns; ``spans`` also
    lists what checksums and context words add.
    """
    found = pii.find(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.base)
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("base", base).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(pii.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        pii.listed(F.col("spans")).alias("spans"))
