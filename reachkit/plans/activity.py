"""Exact activity analytics over landed site views: users, assets, frequency and lateness.

Landing duplicates share a view id, so views are always counted as distinct
view ids. Aggregations group by user or asset with partial aggregation before
the shuffle, which keeps a heavy shared account from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.functions.audiences import standard_audiences
from reachkit.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date
from reachkit.operators import counts
from reachkit.session import new_run_dir
from reachkit.sources.tables import read_table

SITE_VIEW_DEDUPE_SQL = """
SELECT DISTINCT view_id, user_id, asset_id, age_id, user_seg, view_ts, arrival_ts FROM site_views
"""


def site_view_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the site-view table with landing duplicates removed, one row per view id, and return it."""
    views = read_table(spark, data_dir, "site_views")
    path = out_dir or f"{new_run_dir(spark, 'site_view_dedupe')}/site_views"
    counts.dedupe_views(views).write.mode("overwrite").parquet(path)
    return spark.read.schema(views.schema).parquet(path)


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id,
       count(DISTINCT view_id) AS views,
       count(DISTINCT CAST(arrival_ts AS DATE)) AS active_days,
       count(DISTINCT asset_id) AS assets,
       min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival,
       arg_max({'s': user_seg, 'a': age_id}, (arrival_ts, view_id)).s AS last_user_seg,
       arg_max({'s': user_seg, 'a': age_id}, (arrival_ts, view_id)).a AS last_age_id
FROM site_views WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct views, active days and assets, first and last arrival, and the latest labels.

    Views are first reduced to one row per (user, day, asset): a view id belongs
    to exactly one such group, so the user's distinct views are the sum of the
    groups' counts, and the day and asset counts run over the reduced rows.
    """
    views = read_table(spark, data_dir, "site_views").where(F.col("user_id").isNotNull())
    cells = views.groupBy("user_id", utc_date("arrival_ts").alias("day"), "asset_id").agg(
        F.count_distinct("view_id").alias("views"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.max_by(F.struct("arrival_ts", "view_id", "user_seg", "age_id"), F.struct("arrival_ts", "view_id")).alias("_l"))
    g = cells.groupBy("user_id").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("asset_id").alias("assets"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.max_by(F.struct(F.col("_l.user_seg").alias("user_seg"), F.col("_l.age_id").alias("age_id")),
                 F.struct(F.col("_l.arrival_ts"), F.col("_l.view_id"))).alias("_last"))
    return g.select("user_id", "views", "active_days", "assets", "first_arrival", "last_arrival",
                    F.col("_last.user_seg").alias("last_user_seg"), F.col("_last.age_id").alias("last_age_id"))


REACH_BY_ASSET_DAILY_SQL = """
SELECT CAST(arrival_ts AS DATE) AS day, asset_id, count(DISTINCT view_id) AS views, count(DISTINCT user_id) AS users
FROM site_views GROUP BY 1, 2
"""


def reach_by_asset_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct views and users per asset and day, catalog or not."""
    views = read_table(spark, data_dir, "site_views").withColumn("day", utc_date("arrival_ts"))
    return counts.views_and_users(views, "day", "asset_id")


REACH_BY_ASSET_SEGMENT_SQL = """
WITH a AS (
  SELECT asset_id,
         count(DISTINCT user_id) AS u_all,
         count(DISTINCT CASE WHEN user_seg = 'M' THEN user_id END) AS u_male,
         count(DISTINCT CASE WHEN age_id = '18-34' THEN user_id END) AS u_age
  FROM site_views GROUP BY asset_id
),
l AS (
  SELECT asset_id, 'all' AS audience, u_all AS users FROM a
  UNION ALL SELECT asset_id, 'male', u_male FROM a
  UNION ALL SELECT asset_id, 'age_18_34', u_age FROM a
)
SELECT l.asset_id, l.audience, c.title, c.topic, CAST(l.users AS BIGINT) AS users
FROM l LEFT JOIN assets c ON c.asset_id = l.asset_id
"""


def reach_by_asset_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per asset and audience over the span, with the asset's catalog title and topic."""
    views = read_table(spark, data_dir, "site_views").select("asset_id", "user_id", "user_seg", "age_id")
    preds = standard_audiences()
    per_user = views.groupBy("asset_id", "user_id").agg(
        *[F.bool_or(F.coalesce(p, F.lit(False))).alias(f"f_{n}") for n, p in preds.items()])
    has_id = F.col("user_id").isNotNull()
    wide = per_user.groupBy("asset_id").agg(*[F.count_if(has_id & F.col(f"f_{n}")).alias(n) for n in preds])
    rows = F.array(*[F.struct(F.lit(n).alias("audience"), F.col(n).alias("users")) for n in preds])
    long = wide.select("asset_id", F.inline(rows))
    # The catalog is small; Spark broadcasts it when its measured size is under the join threshold.
    catalog = read_table(spark, data_dir, "assets").select("asset_id", "title", "topic")
    return long.join(catalog, "asset_id", "left").select(
        "asset_id", "audience", "title", "topic", F.col("users").cast("bigint"))


TOP_USERS_BY_VIEWS_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT view_id) AS views FROM site_views WHERE user_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(DISTINCT view_id) AS total FROM site_views)
SELECT CAST(row_number() OVER (ORDER BY views DESC, user_id) AS INTEGER) AS rank, user_id, views,
       views / (SELECT total FROM t) AS share
FROM u ORDER BY views DESC, user_id LIMIT 20
"""


def top_users_by_views(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most distinct views, with their share of all views (anonymous included)."""
    views = read_table(spark, data_dir, "site_views").select("view_id", "user_id")
    per_user = views.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("view_id").alias("views"))
    # Top-k keeps k rows per partition and merges them; only k rows ever meet in one task.
    top = per_user.orderBy(F.desc("views"), F.asc("user_id")).limit(k)
    total = views.agg(F.count_distinct("view_id")).first()[0]
    w = Window.orderBy(F.desc("views"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "views",
                      (F.col("views") / F.lit(total)).alias("share"))


TOP_ASSETS_BY_REACH_SQL = """
WITH u AS (
  SELECT v.asset_id, count(DISTINCT v.user_id) AS users
  FROM site_views v WHERE v.user_id IS NOT NULL GROUP BY 1
),
r AS (
  SELECT c.topic, c.asset_id, c.title, u.users,
         row_number() OVER (PARTITION BY c.topic ORDER BY u.users DESC, c.asset_id) AS rn
  FROM u JOIN assets c ON c.asset_id = u.asset_id
)
SELECT topic, CAST(rn AS INTEGER) AS rank, asset_id, title, CAST(users AS BIGINT) AS users FROM r WHERE rn <= 10
"""


def top_assets_by_reach(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Within each catalog topic, the ``k`` assets with the most distinct identified users."""
    views = read_table(spark, data_dir, "site_views").select("asset_id", "user_id").where(
        F.col("user_id").isNotNull())
    per_asset = views.groupBy("asset_id").agg(F.count_distinct("user_id").alias("users"))
    catalog = read_table(spark, data_dir, "assets").select("asset_id", "title", "topic")
    ranked = per_asset.join(catalog, "asset_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("users"), F.asc("asset_id"))))
    return ranked.where(F.col("rank") <= k).select(
        "topic", F.col("rank").cast("int"), "asset_id", "title", "users")


ASSET_EXCLUSIVE_REACH_SQL = """
WITH ua AS (SELECT DISTINCT asset_id, user_id FROM site_views WHERE user_id IS NOT NULL),
one AS (SELECT user_id FROM ua GROUP BY user_id HAVING count(*) = 1)
SELECT ua.asset_id, count(*) AS users, count(one.user_id) AS exclusive_users
FROM ua LEFT JOIN one ON one.user_id = ua.user_id GROUP BY ua.asset_id
"""


def asset_exclusive_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: distinct users, and those who viewed no other asset.

    A user is exclusive to an asset when their smallest and largest asset ids
    agree, so one aggregate per user replaces a join back to the assets.
    """
    views = read_table(spark, data_dir, "site_views").select("asset_id", "user_id").where(
        F.col("user_id").isNotNull())
    users = views.groupBy("asset_id").agg(F.count_distinct("user_id").alias("users"))
    span = views.groupBy("user_id").agg(F.min("asset_id").alias("lo"), F.max("asset_id").alias("hi"))
    exclusive = span.where(F.col("lo") == F.col("hi")).groupBy(F.col("lo").alias("asset_id")).agg(
        F.count(F.lit(1)).alias("exclusive_users"))
    return users.join(exclusive, "asset_id", "left").select(
        "asset_id", "users", F.coalesce("exclusive_users", F.lit(0)).cast("bigint").alias("exclusive_users"))


VIEW_FREQUENCY_DISTRIBUTION_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT view_id) AS f FROM site_views WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(f AS BIGINT) AS frequency, count(*) AS users FROM u GROUP BY f
"""


def view_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users made each exact number of distinct views (no buckets, no cap)."""
    views = read_table(spark, data_dir, "site_views").select("view_id", "user_id").where(
        F.col("user_id").isNotNull())
    per_user = views.groupBy("user_id").agg(F.count_distinct("view_id").alias("frequency"))
    return per_user.groupBy("frequency").agg(F.count(F.lit(1)).alias("users"))


LATE_VIEW_REPORT_SQL = """
WITH v AS (
  SELECT view_id, user_id, CAST(arrival_ts AS DATE) AS day,
         epoch_us(arrival_ts) - epoch_us(view_ts) AS late_us, view_ts
  FROM site_views
),
b AS (
  SELECT *, CASE
    WHEN view_ts IS NULL THEN 'unknown'
    WHEN late_us < 0 THEN 'ahead'
    WHEN late_us < 1000000 THEN '0-1s'
    WHEN late_us < 60000000 THEN '1s-1m'
    WHEN late_us < 3600000000 THEN '1m-1h'
    WHEN late_us < 86400000000 THEN '1h-1d'
    ELSE 'over_1d' END AS band
  FROM v
)
SELECT day, band, count(DISTINCT view_id) AS views, count(DISTINCT user_id) AS users FROM b GROUP BY 1, 2
"""

# Lateness bands: name and upper bound in microseconds (exclusive); the last band is open.
LATENESS_BANDS = [
    ("0-1s", 1 * MICROS_PER_SECOND),
    ("1s-1m", 60 * MICROS_PER_SECOND),
    ("1m-1h", MICROS_PER_HOUR),
    ("1h-1d", 24 * MICROS_PER_HOUR),
]


def lateness_band(arrival: F.Column, event: F.Column) -> F.Column:
    late = F.unix_micros(arrival) - F.unix_micros(event)
    band = F.when(event.isNull(), F.lit("unknown")).when(late < 0, F.lit("ahead"))
    for name, upper in LATENESS_BANDS:
        band = band.when(late < F.lit(upper), F.lit(name))
    return band.otherwise(F.lit("over_1d"))


def late_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and users per arrival day and lateness band (arrival minus client event time)."""
    views = read_table(spark, data_dir, "site_views").select("view_id", "user_id", "view_ts", "arrival_ts")
    banded = views.select("view_id", "user_id", utc_date("arrival_ts").alias("day"),
                          lateness_band(F.col("arrival_ts"), F.col("view_ts")).alias("band"))
    return counts.views_and_users(banded, "day", "band")
