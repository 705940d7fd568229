"""Exact per-row and per-batch jobs over landed site views.

Batches are UTC hours (``batch_hour``) or UTC dates (``day``) of ``arrival_ts``.
Audiences follow the counting job: 'all' = rows with a user id, 'male' = gender
label exactly ``M``, 'age_18_34' = age label exactly ``18-34``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.functions.audiences import AGE_18_34_LABEL, MALE_CODE, matching_names, standard_audiences
from reachkit.functions.timecols import utc_date, utc_hour
from reachkit.operators import counts, exact
from reachkit.operators.calendar import day_calendar, hour_calendar, with_names
from reachkit.session import new_run_dir
from reachkit.sources.tables import read_table

AUDIENCES = ["all", "male", "age_18_34"]

PROJECT_IDS_SQL = """
SELECT date_trunc('hour', arrival_ts) AS batch_hour, user_id FROM site_views WHERE user_id IS NOT NULL
"""


def project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids per hourly batch, repeats included: the input of distinct counting."""
    return counts.project_ids(read_table(spark, data_dir, "site_views"))


SEGMENT_FILTER_GENDER_SQL = "SELECT * FROM site_views WHERE user_seg = 'M'"


def segment_filter_gender(spark: SparkSession, data_dir: str, value: str = MALE_CODE) -> DataFrame:
    """Views whose gender label is exactly ``value`` (case-sensitive, untrimmed)."""
    return counts.label_filter(read_table(spark, data_dir, "site_views"), "user_seg", value)


SEGMENT_FILTER_AGE_SQL = "SELECT * FROM site_views WHERE age_id = '18-34'"


def segment_filter_age(spark: SparkSession, data_dir: str, value: str = AGE_18_34_LABEL) -> DataFrame:
    """Views whose age label is exactly ``value``; the band is compared as text, not as a range."""
    return counts.label_filter(read_table(spark, data_dir, "site_views"), "age_id", value)


RECORD_COUNT_SQL = """
SELECT date_trunc('hour', arrival_ts) AS batch_hour, count(*) AS records FROM site_views GROUP BY 1
"""


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hourly batch, duplicates and anonymous rows included."""
    return counts.record_count(read_table(spark, data_dir, "site_views"))


VIEWS_PER_USER_SQL = """
SELECT CAST(arrival_ts AS DATE) AS day, user_id, count(DISTINCT view_id) AS views
FROM site_views WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct views of each user per day."""
    return counts.views_per_user(read_table(spark, data_dir, "site_views"))


EXACT_DISTINCT_BATCH_SQL = """
SELECT date_trunc('hour', arrival_ts) AS batch_hour, count(DISTINCT user_id) AS users FROM site_views GROUP BY 1
"""


def exact_distinct_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per hourly batch; an hour with only anonymous rows has 0."""
    views = read_table(spark, data_dir, "site_views")
    return views.groupBy(utc_hour("arrival_ts").alias("batch_hour")).agg(
        F.count_distinct("user_id").alias("users"))


EXACT_DISTINCT_SEGMENT_SQL = """
WITH h AS (
  SELECT date_trunc('hour', arrival_ts) AS batch_hour,
         count(DISTINCT user_id) AS a,
         count(DISTINCT CASE WHEN user_seg = 'M' THEN user_id END) AS m,
         count(DISTINCT CASE WHEN age_id = '18-34' THEN user_id END) AS y
  FROM site_views GROUP BY 1
)
SELECT batch_hour, 'all' AS audience, a AS users FROM h
UNION ALL SELECT batch_hour, 'male', m FROM h
UNION ALL SELECT batch_hour, 'age_18_34', y FROM h
"""


def exact_distinct_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per hourly batch for everyone, males and ages 18-34 (0 for an empty audience)."""
    views = read_table(spark, data_dir, "site_views")
    flags = exact.user_batch_flags(views, utc_hour("arrival_ts"), standard_audiences(), batch_name="batch_hour")
    return exact.distinct_per_batch(flags, AUDIENCES, "batch_hour").select(
        "batch_hour", "audience", F.col("users").cast("bigint"))


_DAY_AUDIENCE_CTE = """
v AS (SELECT CAST(arrival_ts AS DATE) AS day, user_id, user_seg, age_id FROM site_views),
aud AS (
  SELECT day, user_id, 'all' AS audience FROM v WHERE user_id IS NOT NULL
  UNION ALL SELECT day, user_id, 'male' FROM v WHERE user_id IS NOT NULL AND user_seg = 'M'
  UNION ALL SELECT day, user_id, 'age_18_34' FROM v WHERE user_id IS NOT NULL AND age_id = '18-34'
),
cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM v), generate_series(lo, hi, INTERVAL 1 DAY) t(g)
)"""

EXACT_DISTINCT_RUNNING_SQL = f"""
WITH {_DAY_AUDIENCE_CTE},
grid AS (SELECT day, audience FROM cal, (VALUES ('all'), ('male'), ('age_18_34')) a(audience)),
daily AS (SELECT day, audience, count(DISTINCT user_id) AS users_day FROM aud GROUP BY 1, 2),
firsts AS (SELECT audience, user_id, min(day) AS first_day FROM aud GROUP BY 1, 2),
news AS (SELECT audience, first_day AS day, count(*) AS new_users FROM firsts GROUP BY 1, 2)
SELECT g.day, g.audience,
       CAST(coalesce(d.users_day, 0) AS BIGINT) AS users_day,
       CAST(coalesce(n.new_users, 0) AS BIGINT) AS new_users,
       CAST(sum(coalesce(n.new_users, 0)) OVER (PARTITION BY g.audience ORDER BY g.day) AS BIGINT) AS users_overall
FROM grid g
LEFT JOIN daily d ON d.day = g.day AND d.audience = g.audience
LEFT JOIN news n ON n.day = g.day AND n.audience = g.audience
"""


def _day_flags(views: DataFrame) -> DataFrame:
    return exact.user_batch_flags(views, utc_date("arrival_ts"), standard_audiences(), batch_name="day")


#: Files per audience in a stored first-seen table, written in parallel.
FIRST_SEEN_FILES = 64


def _store_first_seen(spark: SparkSession, first: DataFrame, job: str) -> DataFrame:
    """Write the first-seen table (partitioned by audience) and continue from the stored copy."""
    path = f"{new_run_dir(spark, job)}/first_seen"
    first.repartition("audience", F.pmod(F.xxhash64("user_id"), F.lit(FIRST_SEEN_FILES))).write.mode("overwrite").partitionBy("audience").parquet(path)
    return spark.read.parquet(path)


def exact_distinct_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and audience: distinct users that day, first-time users, and users since the first day.

    The first-seen table (audience, user_id, first_batch) is stored and is the
    exact running set: its row count through a day is the running total.
    """
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id", "user_seg", "age_id")
    flags = _day_flags(views)
    daily = exact.distinct_per_batch(flags, AUDIENCES, "day").withColumnRenamed("users", "users_day")
    first = _store_first_seen(spark, exact.first_seen(flags, AUDIENCES, "day"), "exact_distinct_running")
    news = exact.new_per_batch(first).withColumnRenamed("batch", "day")
    grid = with_names(day_calendar(views.select(utc_date("arrival_ts").alias("day"))), AUDIENCES)
    out = (grid.join(daily, ["day", "audience"], "left")
           .join(news, ["day", "audience"], "left")
           .withColumnRenamed("day", "batch"))
    out = exact.running_sum(out, "new_users", "users_overall")
    return out.select(
        F.col("batch").alias("day"), "audience",
        F.coalesce("users_day", F.lit(0)).cast("bigint").alias("users_day"),
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        "users_overall")


EXACT_OVERLAP_SQL = f"""
WITH {_DAY_AUDIENCE_CTE},
firsts AS (
  SELECT user_id,
         min(CASE WHEN audience = 'male' THEN day END) AS fm,
         min(CASE WHEN audience = 'age_18_34' THEN day END) AS fa
  FROM aud GROUP BY user_id
)
SELECT c.day,
       (SELECT count(*) FROM firsts WHERE fm <= c.day) AS male_overall,
       (SELECT count(*) FROM firsts WHERE fa <= c.day) AS age_18_34_overall,
       (SELECT count(*) FROM firsts WHERE fm <= c.day AND fa <= c.day) AS overlap_overall
FROM cal c
"""


def exact_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sizes of the male and 18-34 running sets and of their intersection.

    A user can enter the two sets on different rows; they enter the overlap on
    the later of their two first days.
    """
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id", "user_seg", "age_id")
    flags = _day_flags(views)
    first = exact.first_seen(flags, ["male", "age_18_34"], "day")
    both = exact.overlap_entries(first, "male", "age_18_34", "both")
    news = exact.new_per_batch(first.unionByName(both))
    wide = news.groupBy("batch").pivot("audience", ["male", "age_18_34", "both"]).agg(F.first("new_users"))
    cal = day_calendar(views.select(utc_date("arrival_ts").alias("day"))).withColumnRenamed("day", "batch")
    out = cal.join(wide, "batch", "left").withColumn("_k", F.lit(0))
    for src, dst in [("male", "male_overall"), ("age_18_34", "age_18_34_overall"), ("both", "overlap_overall")]:
        out = exact.running_sum(out, src, dst, partition_by="_k")
    return out.select(F.col("batch").alias("day"), "male_overall", "age_18_34_overall", "overlap_overall")


ROLLING_7DAY_REACH_EXACT_SQL = """
WITH v AS (SELECT CAST(arrival_ts AS DATE) AS day, user_id FROM site_views),
ud AS (SELECT DISTINCT day, user_id FROM v WHERE user_id IS NOT NULL),
cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM v), generate_series(lo, hi, INTERVAL 1 DAY) t(g)
)
SELECT c.day,
       (SELECT count(*) FROM ud WHERE ud.day = c.day) AS users_day,
       (SELECT count(DISTINCT user_id) FROM ud WHERE ud.day BETWEEN c.day - 6 AND c.day) AS users_7d
FROM cal c
"""


def rolling_7day_reach_exact(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Distinct users over the trailing ``window_days`` days, and on the day itself.

    Each active (user, day) is fanned out to the ``window_days`` report days it
    covers, then counted distinct per report day: the fan-out is a fixed factor
    of the active user-days, not of the events.
    """
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id")
    ud = views.select(utc_date("arrival_ts").alias("day"), "user_id")
    active = ud.where(F.col("user_id").isNotNull()).distinct()
    spread = active.select(
        "user_id", F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("day"))
    window = spread.groupBy("day").agg(F.count_distinct("user_id").alias("users_7d"))
    daily = active.groupBy("day").agg(F.count(F.lit(1)).alias("users_day"))
    return (day_calendar(ud).join(daily, "day", "left").join(window, "day", "left")
            .select("day",
                    F.coalesce("users_day", F.lit(0)).cast("bigint").alias("users_day"),
                    F.coalesce("users_7d", F.lit(0)).cast("bigint").alias("users_7d")))


RETURNING_USERS_DAILY_SQL = """
WITH v AS (SELECT CAST(arrival_ts AS DATE) AS day, user_id FROM site_views),
ud AS (SELECT DISTINCT day, user_id FROM v WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS fd FROM ud GROUP BY 1),
cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM v), generate_series(lo, hi, INTERVAL 1 DAY) t(g)
)
SELECT c.day,
       CAST(count(ud.user_id) AS BIGINT) AS users,
       CAST(count(CASE WHEN f.fd = c.day THEN 1 END) AS BIGINT) AS new_users,
       CAST(count(ud.user_id) - count(CASE WHEN f.fd = c.day THEN 1 END) AS BIGINT) AS returning,
       CAST(count(nx.user_id) AS BIGINT) AS back_next_day
FROM cal c
LEFT JOIN ud ON ud.day = c.day
LEFT JOIN f ON f.user_id = ud.user_id
LEFT JOIN ud nx ON nx.user_id = ud.user_id AND nx.day = c.day + 1
GROUP BY c.day
"""


def returning_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: users, first-time users, returning users and users back the next day."""
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id")
    ud = views.select(utc_date("arrival_ts").alias("day"), "user_id")
    active = ud.where(F.col("user_id").isNotNull()).distinct()
    # A user's window holds one row per active day, bounded by the span, however many views they made.
    w = Window.partitionBy("user_id").orderBy("day")
    marked = active.select(
        "day",
        (F.col("day") == F.min("day").over(Window.partitionBy("user_id"))).alias("is_new"),
        (F.lead("day").over(w) == F.date_add("day", 1)).alias("back"))
    per_day = marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("is_new").alias("new_users"),
        F.count_if(F.coalesce("back", F.lit(False))).alias("back_next_day"))
    out = day_calendar(ud).join(per_day, "day", "left")
    users = F.coalesce("users", F.lit(0)).cast("bigint")
    new = F.coalesce("new_users", F.lit(0)).cast("bigint")
    return out.select("day", users.alias("users"), new.alias("new_users"), (users - new).alias("returning"),
                      F.coalesce("back_next_day", F.lit(0)).cast("bigint").alias("back_next_day"))


REACH_FREQUENCY_BY_SEGMENT_SQL = """
WITH a AS (
  SELECT 'all' AS audience, user_id, view_id FROM site_views WHERE user_id IS NOT NULL
  UNION ALL SELECT 'male', user_id, view_id FROM site_views WHERE user_id IS NOT NULL AND user_seg = 'M'
  UNION ALL SELECT 'age_18_34', user_id, view_id FROM site_views WHERE user_id IS NOT NULL AND age_id = '18-34'
),
n AS (SELECT * FROM (VALUES ('all'), ('male'), ('age_18_34')) t(audience)),
g AS (SELECT audience, count(DISTINCT user_id) AS users, count(DISTINCT view_id) AS views FROM a GROUP BY 1)
SELECT n.audience, CAST(coalesce(g.users, 0) AS BIGINT) AS users, CAST(coalesce(g.views, 0) AS BIGINT) AS views,
       CASE WHEN coalesce(g.users, 0) = 0 THEN NULL ELSE g.views / g.users END AS avg_frequency
FROM n LEFT JOIN g ON g.audience = n.audience
"""


def reach_frequency_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per audience over the whole span: distinct users, distinct views of qualifying rows, views per user."""
    views = read_table(spark, data_dir, "site_views").select("view_id", "user_id", "user_seg", "age_id")
    preds = standard_audiences()
    tagged = views.withColumn("audience", F.explode(matching_names(preds, "user_id")))
    # A view id belongs to one user, so distinct views per (audience, user) add up.
    per_user = tagged.groupBy("audience", "user_id").agg(F.count_distinct("view_id").alias("v"))
    g = per_user.groupBy("audience").agg(F.count("user_id").alias("users"), F.sum("v").alias("views"))
    names = views.sparkSession.createDataFrame([(n,) for n in AUDIENCES], "audience string")
    out = names.join(g, "audience", "left")
    users = F.coalesce("users", F.lit(0)).cast("bigint")
    nviews = F.coalesce("views", F.lit(0)).cast("bigint")
    return out.select("audience", users.alias("users"), nviews.alias("views"),
                      F.when(users > 0, nviews / users).alias("avg_frequency"))


def sparse_asset(views: DataFrame) -> int:
    """The asset with the fewest identified rows (ties: smallest id): a naturally sparse audience."""
    row = (views.where(F.col("user_id").isNotNull()).groupBy("asset_id").count()
           .orderBy("count", "asset_id").select("asset_id").first())
    if row is None:
        raise ValueError("no identified site views")
    return int(row[0])


EMPTY_BATCH_CARRY_SQL = """
WITH pick AS (
  SELECT asset_id FROM site_views WHERE user_id IS NOT NULL
  GROUP BY asset_id ORDER BY count(*), asset_id LIMIT 1
),
r AS (
  SELECT date_trunc('hour', arrival_ts) AS batch_hour, user_id FROM site_views
  WHERE user_id IS NOT NULL AND asset_id = (SELECT asset_id FROM pick)
),
cal AS (
  SELECT g AS batch_hour FROM (
    SELECT date_trunc('hour', min(arrival_ts)) AS lo, date_trunc('hour', max(arrival_ts)) AS hi FROM site_views
  ), generate_series(lo, hi, INTERVAL 1 HOUR) t(g)
),
f AS (SELECT user_id, min(batch_hour) AS fh FROM r GROUP BY 1)
SELECT c.batch_hour,
       (SELECT count(*) FROM r WHERE r.batch_hour = c.batch_hour) AS records,
       (SELECT count(DISTINCT user_id) FROM r WHERE r.batch_hour = c.batch_hour) AS users_batch,
       (SELECT count(*) FROM f WHERE f.fh <= c.batch_hour) AS users_overall
FROM cal c
"""


def empty_batch_carry(spark: SparkSession, data_dir: str, asset_id: int | None = None) -> DataFrame:
    """Every hour of the table's span for one asset's audience: 0 for empty hours, overall carried forward.

    Without ``asset_id`` the sparsest asset is reported, the case this job exists for.
    """
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id", "asset_id")
    if asset_id is None:
        asset_id = sparse_asset(views)
    rows = (views.where((F.col("asset_id") == F.lit(asset_id)) & F.col("user_id").isNotNull())
            .select(utc_hour("arrival_ts").alias("batch_hour"), "user_id"))
    per_hour = rows.groupBy("batch_hour").agg(F.count(F.lit(1)).alias("records"),
                                              F.count_distinct("user_id").alias("users_batch"))
    first = rows.groupBy("user_id").agg(F.min("batch_hour").alias("batch_hour"))
    news = first.groupBy("batch_hour").agg(F.count(F.lit(1)).alias("new_users"))
    cal = hour_calendar(views.select(utc_hour("arrival_ts").alias("batch_hour")))
    out = (cal.join(per_hour, "batch_hour", "left").join(news, "batch_hour", "left")
           .withColumn("_k", F.lit(0)).withColumnRenamed("batch_hour", "batch"))
    out = exact.running_sum(out, "new_users", "users_overall", partition_by="_k")
    return out.select(F.col("batch").alias("batch_hour"),
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("users_batch", F.lit(0)).cast("bigint").alias("users_batch"),
                      "users_overall")
