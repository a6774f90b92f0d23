"""Shards of equal size from a consistent-hash ring with bounded loads.

Every shard has many points on a ring of hashes, and a row belongs to the
first point clockwise from its own hash.  A shard takes no more rows than its
share; rows that find it full go on clockwise to the next shard with room.  So
the shards are balanced whatever the keys, and a change of the number of
shards moves few rows beside those that have to move.

The rows of one arc, the stretch before a point, are interchangeable, so the
overflow is settled with the arcs' row counts alone: at most ``shards *
points`` numbers, however many rows there are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.store import stored

POINTS = 128
CELL_ROWS = 10_000
RING = 1 << 62


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """The ring's points in order, each with its shard."""
    place = lambda s, p: int.from_bytes(hashlib.sha256(f"{s}/{p}".encode()).digest()[:8]) % RING
    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def settle(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """``arc``, ``first``, ``shard``, ``slot``: where the rows of each arc go.

    Rows from number ``first`` of the arc on take the shard's slots from
    ``slot`` on, until the arc's next entry.  Every arc first fills its own
    shard; what is left then walks clockwise.
    """
    used, left, out = [0] * len(room), [], []
    for arc, (count, shard) in enumerate(zip(counts, owners)):
        taken = min(count, room[shard] - used[shard])
        if taken:
            out.append((arc, 0, shard, used[shard]))
            used[shard] += taken
        left.append(count - taken)
    for arc, count in enumerate(left):
        step = arc
        while count:
            step = (step + 1) % len(owners)
            shard = owners[step]
            taken = min(count, room[shard] - used[shard])
            if taken:
                out.append((arc, counts[arc] - count, shard, used[shard]))
                used[shard] += taken
                count -= taken
    return out


def assign(spark: SparkSession, rows: DataFrame, shards: int, key: str = "doc_id",
           slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """Add ``shard`` and ``slot``, gapless from 0 within each shard.

    With ``slack`` 0 the shards' row counts differ by at most one; otherwise a
    shard may hold that share more than the mean, and fewer rows move.  Null
    keys hash like any other value.  Rows are told apart by their other
    columns, so one frequent key spreads over the ring unless whole rows are
    equal.  Columns of the input called ``shard`` or ``slot`` are replaced; all
    others stay, whatever their names.
    """
    total = rows.count()
    cells = -(-total // CELL_ROWS) or 1
    place = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in dict.fromkeys([key, *rows.columns])]), F.lit(RING))
    placed = stored(spark, rows.select(F.struct("*").alias("_row"), place.alias("_hash")), "ring-rows")
    edges = ring(shards, points)
    places, owners = [p for p, _ in edges], [s for _, s in edges]
    arcs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip([0, *places[:-1]], places))]
                                 + [(0, places[-1], RING)], "arc int, start long, end long")
    # An arc is cut into cells of some thousand rows, each numbered by one task.
    cell = F.floor(F.col("_hash") / F.lit(-(-RING // cells)))
    bounds = F.broadcast(arcs.select("arc", "start", "end"))
    placed = placed.join(bounds, (F.col("_hash") >= F.col("start")) & (F.col("_hash") < F.col("end"))) \
        .withColumn("cell", cell).drop("end")
    counts = placed.groupBy("arc", "start", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("arc").orderBy("start", "cell")
                             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored(spark, counts.withColumn("before", F.coalesce(before, F.lit(0))), "ring-cells")
    sizes = {r.arc: r.n for r in offsets.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    room = [total // shards + (s < total % shards) if not slack else int(total * (1 + slack) / shards) + 1
            for s in range(shards)]
    plan = settle([sizes.get(i, 0) for i in range(len(owners))], owners, room)
    spans: dict[int, list] = {}
    for arc, first, shard, slot in plan:
        spans.setdefault(arc, []).append((first, shard, slot))
    table = spark.createDataFrame(
        [(arc, sorted(found)) for arc, found in spans.items()] or [(-1, [(0, 0, 0)])],
        "arc int, spans array<struct<first: long, shard: int, slot: long>>")
    number = F.row_number().over(Window.partitionBy("arc", "start", "cell").orderBy("_hash")) - 1
    numbered = (placed.withColumn("_number", number)
                .join(offsets.select("arc", "start", "cell", "before"), ["arc", "start", "cell"])
                .withColumn("_number", F.col("_number") + F.col("before"))
                .join(F.broadcast(table), "arc"))
    span = F.element_at(F.filter("spans", lambda x: x.first <= F.col("_number")), -1)
    return (numbered.withColumn("_span", span)
            .select(*[F.col(f"_row.`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")],
                    F.col("_span.shard").alias("shard"),
                    (F.col("_span.slot") + F.col("_number") - F.col("_span.first")).alias("slot")))
