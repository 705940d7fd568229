"""Joins of a wide table with ids of few of its rows, which move only the rows that may match.

The ids are folded into bitmaps of a fixed total size, small enough to be sent to every task. Rows whose bit is
not set have no match and stay where they are; only the others go through a real join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in all, 4 MB, in bitmaps of 32,768.
BITS = 1 << 25
_MAP = 32_768


def with_maybe(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Adds ``_maybe``: false where ``column`` is surely not among ``ids`` (a table of one column)."""
    bit = lambda name: F.pmod(F.xxhash64(name), F.lit(BITS))
    known = ids.toDF("_id").select(bit("_id").alias("_bit"))
    maps = known.groupBy(F.expr(f"_bit div {_MAP}").alias("_part")).agg(F.bitmap_construct_agg(F.col("_bit") % _MAP).alias("_map"))
    joined = rows.withColumn("_bit", bit(column)).join(F.broadcast(maps), F.expr(f"_bit div {_MAP}") == F.col("_part"), "left")
    byte = F.conv(F.hex(F.expr(f"substring(_map, cast(_bit % {_MAP} div 8 + 1 as int), 1)")), 16, 10).cast("int")
    found = F.expr("shiftleft(1, cast(_bit % 8 as int))").bitwiseAND(byte) != 0
    return joined.select(*[rows[c] for c in rows.columns], F.coalesce(found, F.lit(False)).alias("_maybe"))


def matching(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` may be among ``ids``: all that are, and few others."""
    return with_maybe(rows, ids, column).where("_maybe").drop("_maybe")


def without(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not among ``ids``."""
    flagged = with_maybe(rows, ids, column)
    unsure = flagged.where("_maybe").drop("_maybe")
    gone = ids.toDF("_id").distinct()
    return flagged.where("not _maybe").drop("_maybe").union(unsure.join(gone, unsure[column] == gone["_id"], "left_anti"))
