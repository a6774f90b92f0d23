"""From raw documents to token ids in five stages.

Toxic documents and texts in no known language go, one document of each group
of near duplicates stays, text is repeated until tidy and noisy text have their
shares of the tokens, and the result is encoded.  Each stage works on everything that the
one before it kept, and its result is stored before the next one starts.
Rows are told apart by a key of their own, as ids can be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, jobs, language, mixing, simhash, toxicity
from carelake.llm.store import stored
from carelake.sources.tables import read_table


# Marks the key in a column's metadata, which Parquet files keep; a column of the
# documents that only has the same name is left alone.
KEY_MARK = "numbers_rows"


def key_of(docs: DataFrame) -> str | None:
    """The name of the column that ``keyed`` added."""
    return next((f.name for f in docs.schema.fields if f.metadata.get(KEY_MARK)), None)


def keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each row, and the key's name, which no other
    column has.  They are stored so that the key stays the same."""
    name = key_of(docs)
    if name:
        return docs, name
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    key = F.monotonically_increasing_id().alias(name, metadata={KEY_MARK: True})
    return stored(spark, docs.select("*", key), "keyed-documents"), name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic."""
    docs, key = keyed(spark, docs)
    model = toxicity.fit(spark, docs, read_table(spark, sf_dir, "labels"))
    toxic = toxicity.score(spark, docs, model, id=key).where("predicted = 1").select(key)
    return docs.join(toxic, key, "left_anti").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like one of the labelled languages."""
    docs, key = keyed(spark, docs)
    known = language.fit(spark, docs)
    unknown = language.identify(spark, docs, known, id=key).where("rejected").select(key)
    return docs.join(unknown, key, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    docs, key = keyed(spark, docs)
    # Ordered by id, rows without one last.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key"))
    groups = simhash.group(spark, docs.select(place.alias("place"), "text"), id="place",
                           words=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)
    copies = groups.where("place.key <> component_id.key").select(F.col("place.key").alias(key))
    return docs.join(copies, key, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until each kind of text has its target share; none is
    dropped.  The row key goes, as it no longer tells rows apart."""
    shaped = mixing.shaped(spark, docs)
    fitted = mixing.fit(spark, shaped, read_table(spark, sf_dir, "labels"), jobs.QUALITY_TARGETS,
                        least_rate=1.0)
    return mixing.mixed(shaped, fitted).drop(key_of(docs) or "")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(spark, docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
