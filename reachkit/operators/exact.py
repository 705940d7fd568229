"""Exact distinct users: per-batch counts, first-seen sets, running totals and overlaps.

Every job first reduces events to one row per (batch, user) holding one flag per
audience; partial aggregation makes that reduction map-side, so a user with a
third of all rows does not overload a task. Running figures come from each
user's first qualifying batch, never from sets collected on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def user_batch_flags(df: DataFrame, batch: Column, audiences: Mapping[str, Column], id_col: str = "user_id",
                     batch_name: str = "batch") -> DataFrame:
    """One row per (batch, user id) - NULL id included as its own group - with ``bool_or`` per audience."""
    aggs = [F.bool_or(F.coalesce(pred, F.lit(False))).alias(f"f_{name}") for name, pred in audiences.items()]
    return df.groupBy(batch.alias(batch_name), F.col(id_col).alias("user_id")).agg(*aggs)


def distinct_per_batch(flags: DataFrame, audiences: list[str], batch_name: str = "batch") -> DataFrame:
    """Distinct users per batch and audience, long form; 0 for an audience without users."""
    has_id = F.col("user_id").isNotNull()
    aggs = [F.count_if(has_id & F.col(f"f_{a}")).alias(f"_n{i}") for i, a in enumerate(audiences)]
    wide = flags.groupBy(batch_name).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("audience"), F.col(f"_n{i}").alias("users"))
                     for i, a in enumerate(audiences)])
    return wide.select(batch_name, F.inline(rows))


def first_seen(flags: DataFrame, audiences: list[str], batch_name: str = "batch") -> DataFrame:
    """First qualifying batch of each (audience, user): the exact running set, one row per member."""
    wide = (flags.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(*[F.min(F.when(F.col(f"f_{a}"), F.col(batch_name))).alias(f"_first{i}")
                   for i, a in enumerate(audiences)]))
    rows = F.array(*[F.struct(F.lit(a).alias("audience"), F.col(f"_first{i}").alias("first_batch"))
                     for i, a in enumerate(audiences)])
    return (wide.select("user_id", F.inline(rows))
            .where(F.col("first_batch").isNotNull())
            .select("audience", "user_id", "first_batch"))


def overlap_entries(first: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Users in both running sets enter the overlap at the later of their two first batches."""
    pair = (first.where(F.col("audience").isin(a, b))
            .groupBy("user_id")
            .agg(F.min(F.when(F.col("audience") == a, F.col("first_batch"))).alias("_fa"),
                 F.min(F.when(F.col("audience") == b, F.col("first_batch"))).alias("_fb")))
    return (pair.where(F.col("_fa").isNotNull() & F.col("_fb").isNotNull())
            .select(F.lit(name).alias("audience"), "user_id", F.greatest("_fa", "_fb").alias("first_batch")))


def new_per_batch(first: DataFrame) -> DataFrame:
    return first.groupBy("audience", F.col("first_batch").alias("batch")).agg(F.count(F.lit(1)).alias("new_users"))


def running_sum(df: DataFrame, value: str, out: str, partition_by: str = "audience", order_by: str = "batch") -> DataFrame:
    """Cumulative sum per audience over a complete, small calendar of batches."""
    w = Window.partitionBy(partition_by).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(F.coalesce(F.col(value), F.lit(0))).over(w).cast("bigint"))
