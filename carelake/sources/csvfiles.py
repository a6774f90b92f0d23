"""What CSV files look like, found in one pass over all of them.

A quoted cell may hold line breaks, and then a file can only be read from its
start, by one task.  Most files have none.  Telling them apart beforehand lets
those be read by many tasks, and files with equal headers be read together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.fs import escape_glob

# A cell in quotes, from the comma before it to the comma or line end after it.
QUOTED_CELL = r'(\A|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'


def describe_files(spark: SparkSession, paths: list[str], sizes: bool = False) -> DataFrame:
    """One row for each file at or below ``paths`` that holds any line.

    * ``path``: as Spark names it in ``_metadata.file_path``
    * ``header``: the first line that is not empty; NULL if a quote is left open in it
    * ``data_lines``: lines after it, without empty ones
    * ``one_line_each``: whether every row is one line, so that the file can be
      split.  A quote outside a whole quoted cell, a carriage return that ends
      no line and lines of blanks all count against it.
    * ``size``: its bytes, if ``sizes`` are asked for
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
             .text([escape_glob(p) for p in paths])
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                     F.col("_metadata.file_size").alias("size"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").endswith("\r").alias("returned"),
                     F.regexp_replace("value", r"\r\z", "").alias("line")))
    line, filled = F.col("line"), F.col("line") != ""
    left_open = line.contains('"') & F.regexp_replace(line, QUOTED_CELL, "$1").contains('"')
    broken = left_open | line.contains("\r") | line.rlike(r"\A\s+\z")
    first = F.struct("start", "place", F.when(~left_open, line).alias("line"))
    return lines.groupBy("path").agg(
        F.min(F.when(filled & (F.col("start") == 0), first)).alias("first"),
        F.count(F.when(filled, 1)).alias("lines"), F.max(broken).alias("broken"),
        F.min(F.struct("start", "place", "returned")).alias("top"), F.max("returned").alias("returned"),
        F.max("size").alias("size")).select(
        "path", F.col("first.line").alias("header"), F.greatest(F.col("lines") - 1, F.lit(0)).alias("data_lines"),
        (~F.col("broken") & (F.col("top.returned") | ~F.col("returned"))).alias("one_line_each"),
        *(["size"] if sizes else []))
