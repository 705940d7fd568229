"""Visits: each user's views grouped into sessions by the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.functions.timecols import MICROS_PER_HOUR, utc_floor
from reachkit.session import spread_by
from reachkit.sources.tables import read_table

SITE_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT view_id, user_id, asset_id, coalesce(view_ts, arrival_ts) AS t FROM site_views WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY t, view_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t, view_id) AS nth FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS views, count(DISTINCT asset_id) AS assets,
       first(asset_id ORDER BY t, view_id) AS entry_asset_id, last(asset_id ORDER BY t, view_id) AS exit_asset_id
FROM s GROUP BY user_id, nth
"""


def _numbered(rows: DataFrame, keys: list[str], order: list[str], start: str, end: str, gap_micros: int) -> DataFrame:
    """Adds ``_nth``: a number that grows wherever more than the gap lies before a row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(w)) > gap_micros
    return rows.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_nth", F.sum("_new").over(w))


def sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of all users: a view belongs to the one before it unless more than the gap lies between them.

    Views are grouped within each user's hours first, so that a shared account's views spread over many tasks. The
    pieces of a session, at most a few for each user and hour, are then joined again. Copies of a view count once.
    """
    gap = gap_minutes * 60_000_000
    time = F.coalesce("view_ts", "arrival_ts")
    rows = views.where(F.col("user_id").isNotNull()).select("view_id", "user_id", "asset_id", time.alias("t"), utc_floor(time, MICROS_PER_HOUR).alias("hour"))
    # One shuffle serves the copies, the order within an hour and the pieces.
    rows = spread_by(rows, "user_id", "hour").dropDuplicates(["user_id", "hour", "view_id"])
    pieces = _numbered(rows, ["user_id", "hour"], ["t", "view_id"], "t", "t", gap).groupBy("user_id", "hour", "_nth").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n"), F.collect_set("asset_id").alias("seen"),
        F.min_by("asset_id", F.struct("t", "view_id")).alias("entry"), F.max_by("asset_id", F.struct("t", "view_id")).alias("exit"))
    joined = _numbered(pieces.drop("_nth"), ["user_id"], ["start"], "start", "end", gap)
    return joined.groupBy("user_id", "_nth").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).cast("bigint").alias("assets"),
        F.min_by("entry", "start").alias("entry_asset_id"), F.max_by("exit", "start").alias("exit_asset_id")).drop("_nth")


def site_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: start, end, views, distinct assets, and the assets at which they begin and end."""
    return sessions(read_table(spark, data_dir, "site_views"), gap_minutes)
