"""Audience overlaps from theta sketches, for overlaps that are small beside the audiences.

Sketches are built per day, so a day's partial sketches meet in one task only for that day, and any span of days
is answered by merging them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.functions.audiences import AGE_18_34, MALE, standard_audiences
from reachkit.functions.timecols import utc_date
from reachkit.operators import theta
from reachkit.operators.calendar import day_calendar
from reachkit.sources.tables import read_table

#: Columns of the views that a segment definition may name.
ATTRIBUTES = ("user_seg", "age_id")


def daily_segment_sketches(views: DataFrame, segment_defs: DataFrame, lg_k: int = theta.DEFAULT_LG_K) -> DataFrame:
    """One sketch per UTC arrival day and defined segment with viewers: ``day``, ``segment_name``, ``sketch``.

    Labels are looked up in the catalog by a join, so the plan is the same for any number of segments.
    """
    labels = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("match_value")) for a in ATTRIBUTES])
    rows = views.where("user_id is not null").select(utc_date("arrival_ts").alias("day"), "user_id", F.inline(labels))
    found = rows.join(segment_defs.select("attribute", "match_value", "segment_name"), ["attribute", "match_value"])
    return found.groupBy("day", "segment_name").agg(F.theta_sketch_agg("user_id", lg_k).alias("sketch"))


def pair_overlaps(sketches: DataFrame, segment_defs: DataFrame) -> DataFrame:
    """Sizes, common users and Jaccard index of every pair of defined segments, from one sketch for each."""
    names = segment_defs.agg(F.collect_set("segment_name").alias("names"))
    pairs = names.select("names", F.explode("names").alias("segment_a")).select(
        "segment_a", F.explode(F.filter("names", lambda n: n > F.col("segment_a"))).alias("segment_b"))
    both = pairs.join(sketches.select(F.col("segment_name").alias("segment_a"), F.col("sketch").alias("a")), "segment_a", "left").join(
        sketches.select(F.col("segment_name").alias("segment_b"), F.col("sketch").alias("b")), "segment_b", "left")
    out = both.select("segment_a", "segment_b", theta.estimate("a").alias("users_a"), theta.estimate("b").alias("users_b"),
                      theta.shared("a", "b").alias("both"))
    either = F.col("users_a") + F.col("users_b") - F.col("both")
    return out.withColumn("jaccard", F.when(either > 0, F.col("both") / either))


def segment_overlap_theta(spark: SparkSession, data_dir: str, start_day: str | None = None, end_day: str | None = None,
                          lg_k: int = theta.DEFAULT_LG_K) -> DataFrame:
    """Estimated overlap of every pair of defined segments among viewers, over all days or an inclusive range."""
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id", *ATTRIBUTES)
    if start_day is not None:
        views = views.where(utc_date("arrival_ts") >= F.to_date(F.lit(start_day)))
    if end_day is not None:
        views = views.where(utc_date("arrival_ts") <= F.to_date(F.lit(end_day)))
    defs = read_table(spark, data_dir, "segment_defs")
    return pair_overlaps(theta.merge(daily_segment_sketches(views, defs, lg_k), ["segment_name"], lg_k=lg_k), defs)


def running_overlap_theta(spark: SparkSession, data_dir: str, lg_k: int = theta.DEFAULT_LG_K) -> DataFrame:
    """Per day: estimated males and ages 18-34 seen so far, and the users in both."""
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id", *ATTRIBUTES)
    day = utc_date("arrival_ts").alias("day")
    audiences = standard_audiences()
    daily = views.groupBy(day).agg(*[F.theta_sketch_agg(F.when(audiences[name], F.col("user_id")), lg_k).alias(name) for name in (MALE, AGE_18_34)])
    # One row per day; the frame merges stored sketches, never views.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = day_calendar(views.select(day)).join(daily, "day", "left").select(
        "day", *[F.theta_union_agg(name, lg_k).over(so_far).alias(name) for name in (MALE, AGE_18_34)])
    return run.select("day", theta.estimate(MALE).alias("male_overall"), theta.estimate(AGE_18_34).alias("age_18_34_overall"),
                      theta.shared(MALE, AGE_18_34).alias("overlap_overall"))
