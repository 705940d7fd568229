"""Row-level projections, exact-label filters and simple counts over site views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachkit.functions.timecols import utc_date, utc_hour
from reachkit.session import spread_by


def project_ids(views: DataFrame, batch_col: Column | None = None, id_col: str = "user_id") -> DataFrame:
    """The id of every row with an id, repeats included, tagged with its hourly batch."""
    batch = utc_hour("arrival_ts") if batch_col is None else batch_col
    return views.where(F.col(id_col).isNotNull()).select(batch.alias("batch_hour"), F.col(id_col))


def label_filter(views: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose label equals ``value`` exactly (no trimming or case folding; NULL never matches)."""
    return views.where(F.col(column) == F.lit(value))


def record_count(views: DataFrame) -> DataFrame:
    """Rows per hourly batch, repeats and anonymous rows included."""
    return views.groupBy(utc_hour("arrival_ts").alias("batch_hour")).agg(F.count(F.lit(1)).alias("records"))


def views_per_user(views: DataFrame) -> DataFrame:
    """Distinct view ids per (UTC day, user); landing duplicates count once."""
    return (views.where(F.col("user_id").isNotNull())
            .groupBy(utc_date("arrival_ts").alias("day"), "user_id")
            .agg(F.count_distinct("view_id").alias("views")))


def views_and_users(views: DataFrame, *groups: str) -> DataFrame:
    """Distinct view ids and user ids per group.

    Nearly every view id is new, so collecting them where the views are read would only fill memory: each id becomes a
    row, and all rows are dealt over many tasks before repeats are dropped.
    """
    ids = F.array(F.struct(F.lit(True).alias("is_view"), F.col("view_id").alias("id")),
                  F.struct(F.lit(False).alias("is_view"), F.col("user_id").alias("id")))
    once = spread_by(views.select(*groups, F.inline(ids)), *groups, "is_view", "id").distinct()
    known = F.col("id").isNotNull()
    return once.groupBy(*groups).agg(F.count_if(known & F.col("is_view")).alias("views"), F.count_if(known & ~F.col("is_view")).alias("users"))


def dedupe_views(views: DataFrame) -> DataFrame:
    """One row per view id. Rows sharing a view id are identical copies, so any one serves."""
    return views.dropDuplicates(["view_id"])
