"""Complete calendars of batches, so that empty days and hours still get report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_calendar(df: DataFrame, day_col: str = "day", name: str = "day") -> DataFrame:
    """Every DATE from the smallest to the largest ``day_col`` of ``df`` (one row each)."""
    bounds = df.agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(name))


def hour_calendar(df: DataFrame, hour_col: str = "batch_hour", name: str = "batch_hour") -> DataFrame:
    """Every UTC hour from the smallest to the largest ``hour_col`` (already truncated) of ``df``."""
    bounds = df.agg(F.min(hour_col).alias("_lo"), F.max(hour_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(name))


def with_names(calendar: DataFrame, names: list[str], name: str = "audience") -> DataFrame:
    """Each calendar row repeated once per name (a small fixed fan-out, not a join)."""
    return calendar.withColumn(name, F.explode(F.array(*[F.lit(n) for n in names])))
