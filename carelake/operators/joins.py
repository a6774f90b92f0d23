"""Joins against small sides whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on rows of a side that may be broadcast.  Dimension-like sides
# (one row per facility, per file or per route) stay far below it; above it
# the join falls back to a shuffle join, where adaptive execution still
# splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000
# Upper bound on the estimated size of a broadcast side, which every
# executor receives.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Rows of one key that a shuffle join may send to one task; keys with more are
# cut into shares.
SHARE_ROWS = 1_000_000
# Shares of the rows without a key, which match nothing wherever they go.
NULL_SHARES = 1 << 16

# Estimated bytes per value, by type, for sizing a broadcast side.
_VALUE_BYTES = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4,
                T.FloatType: 4, T.DateType: 4, T.LongType: 8, T.DoubleType: 8,
                T.TimestampType: 8, T.TimestampNTZType: 8}
_TEXT_BYTES = 48


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough in-memory size of one row of ``df`` (text and nested values
    counted generously)."""
    total = 16
    for field in df.schema.fields:
        total += 8 + _VALUE_BYTES.get(type(field.dataType), _TEXT_BYTES)
    return total


def row_limit(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
              byte_limit: int = BROADCAST_BYTE_LIMIT) -> int:
    """Rows of ``small`` that may be broadcast: the row bound, lowered so the
    estimated size stays within the byte bound."""
    return max(1, min(limit, byte_limit // estimated_row_bytes(small)))


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``small`` is within the broadcast bounds (counted with a
    limit, so the check stops early on a large side)."""
    rows = row_limit(small, limit)
    return small.limit(rows + 1).count() <= rows


def checked(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
            known_rows: int | None = None) -> DataFrame:
    """``small`` with a broadcast hint if it is within the broadcast bounds.

    ``known_rows`` is an upper bound on the rows of ``small`` already
    established (for example the row count of the table it was derived
    from); it saves counting again.
    """
    return F.broadcast(small) if _fits(small, limit, known_rows) else small


def _fits(small: DataFrame, limit: int, known_rows: int | None) -> bool:
    if known_rows is not None:
        return known_rows <= row_limit(small, limit)
    return fits_broadcast(small, limit)


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "left",
                 limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after its size
    was checked."""
    return big.join(checked(small, limit, known_rows), on, how)


def _unused_name(name: str, *frames: DataFrame) -> str:
    """``name``, lengthened until no frame has such a column."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name in taken:
        name += "_"
    return name


def join_spread(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None,
                share_rows: int = SHARE_ROWS) -> DataFrame:
    """Join on one key column of which a few values may hold most of ``big``.

    A ``small`` within the broadcast bounds is broadcast.  Otherwise the rows
    of each key are counted first, and keys with more than ``share_rows`` are
    cut into shares that go to different tasks, each with its own copy of the
    key's rows of ``small``.  A row's share follows from a hash of its values,
    so a task that runs again sends it to the same place; only exact repeats
    of one row stay together.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a spread join is left or inner, not {how}")
    if _fits(small, limit, known_rows):
        return big.join(F.broadcast(small), key, how)
    shares, share = _unused_name("shares", big, small), _unused_name("share", big, small)
    heavy = (big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(shares))
             .where(F.col(shares) > share_rows)
             .withColumn(shares, F.ceil(F.col(shares) / share_rows)).checkpoint())
    values = [F.col(f"`{f.name}`") for f in big.schema.fields if not isinstance(f.dataType, T.MapType)]
    count = F.when(F.col(key).isNull(), NULL_SHARES).otherwise(F.coalesce(shares, F.lit(1)))
    left = join_checked(big, heavy, key).withColumn(share, F.pmod(F.xxhash64(*values), count)).drop(shares)
    every = F.sequence(F.lit(0).cast("bigint"), F.coalesce(shares, F.lit(1)) - 1)
    right = join_checked(small, heavy, key).withColumn(share, F.explode(every)).drop(shares)
    return left.join(right, [key, share], how).drop(share)


def gather_equal_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` dealt to tasks so that those equal in ``columns`` meet in one.

    Grouping by whole wide rows otherwise starts with a hash table of nearly
    all rows that a task reads, which grows with the size of the input files.
    After this the grouping needs no shuffle of its own, and its tables are as
    small as the shuffle's partitions.  Floating-point columns take no part,
    as grouping changes them first (-0.0 to 0.0).
    """
    plain = [F.col(f"`{f.name}`") for f in rows.schema.fields if f.name in columns
             and isinstance(f.dataType, (T.StringType, T.DateType, T.LongType, T.IntegerType))]
    return rows.repartition(*plain) if plain else rows


def semi_join_checked(big: DataFrame, small: DataFrame, on,
                      limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Keep rows of ``big`` that have a match in ``small`` (columns unchanged)."""
    joined = join_checked(big, small, on, "left_semi", limit, known_rows)
    return joined.select(*[f"`{c}`" for c in big.columns])


def anti_join_checked(big: DataFrame, small: DataFrame, on,
                      limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Keep rows of ``big`` that have no match in ``small`` (columns unchanged)."""
    joined = join_checked(big, small, on, "left_anti", limit, known_rows)
    return joined.select(*[f"`{c}`" for c in big.columns])
