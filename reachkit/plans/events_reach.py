"""Daily reach over the shared ``events`` table.

That table carries no demographics, so stand-in segments come from the id:
male when ``user_id mod 2 = 0`` and aged 18-34 when ``user_id mod 5 = 1``
(non-negative remainders). Per day: records, distinct users that day and so far
in total, male and 18-34, and the users in both running segments. User figures
are HyperLogLog estimates at 12-bit precision; one scan builds every sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.operators.calendar import day_calendar
from reachkit.operators.sketches import DEFAULT_LG_K, estimate, overlap
from reachkit.sources.tables import read_table

# Exact counts; at small scale the sketch estimates equal them.
EVENTS_DAILY_REACH_SQL = """
WITH d AS (
  SELECT CAST(ts AS DATE) AS day, user_id,
         user_id IS NOT NULL AND user_id % 2 = 0 AS male,
         user_id IS NOT NULL AND ((user_id % 5) + 5) % 5 = 1 AS age
  FROM events
),
cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(day) lo, max(day) hi FROM d), generate_series(lo, hi, INTERVAL 1 DAY) t(g)
),
per_day AS (
  SELECT day, count(*) AS records,
         count(DISTINCT user_id) AS users_day,
         count(DISTINCT CASE WHEN male THEN user_id END) AS male_day,
         count(DISTINCT CASE WHEN age THEN user_id END) AS age_18_34_day
  FROM d GROUP BY day
),
firsts AS (
  SELECT user_id, min(day) AS f_all,
         min(CASE WHEN male THEN day END) AS f_male,
         min(CASE WHEN age THEN day END) AS f_age
  FROM d WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT c.day,
       CAST(coalesce(p.records, 0) AS BIGINT) AS records,
       CAST(coalesce(p.users_day, 0) AS BIGINT) AS users_day,
       CAST(coalesce(p.male_day, 0) AS BIGINT) AS male_day,
       CAST(coalesce(p.age_18_34_day, 0) AS BIGINT) AS age_18_34_day,
       (SELECT count(*) FROM firsts WHERE f_all <= c.day) AS users_overall,
       (SELECT count(*) FROM firsts WHERE f_male <= c.day) AS male_overall,
       (SELECT count(*) FROM firsts WHERE f_age <= c.day) AS age_18_34_overall,
       (SELECT count(*) FROM firsts WHERE f_male <= c.day AND f_age <= c.day) AS overlap_overall
FROM cal c LEFT JOIN per_day p ON p.day = c.day
ORDER BY c.day
"""


def id_segments(id_col: str = "user_id") -> dict[str, F.Column]:
    """Stand-in demographics derived from the id."""
    uid = F.col(id_col)
    return {
        "users": uid.isNotNull(),
        "male": F.pmod(uid, F.lit(2)) == 0,
        "age_18_34": F.pmod(uid, F.lit(5)) == 1,
    }


def daily_reach(events: DataFrame, day_col: F.Column, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Daily and running reach for the id-derived segments, with the male/18-34 overlap."""
    segs = id_segments()
    per_day = events.groupBy(day_col.alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.hll_sketch_agg(F.when(pred, F.col("user_id")), lg_k).alias(f"sk_{name}") for name, pred in segs.items()],
    )
    days = day_calendar(events.select(day_col.alias("day"))).join(per_day, "day", "left")
    # One row per day: the window sees only the calendar, never the events.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        "day", "records",
        *[F.col(f"sk_{n}") for n in segs],
        *[F.hll_union_agg(f"sk_{n}").over(w).alias(f"run_{n}") for n in segs],
    )
    return running.select(
        "day",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        estimate("sk_users").alias("users_day"),
        estimate("sk_male").alias("male_day"),
        estimate("sk_age_18_34").alias("age_18_34_day"),
        estimate("run_users").alias("users_overall"),
        estimate("run_male").alias("male_overall"),
        estimate("run_age_18_34").alias("age_18_34_overall"),
        overlap(F.col("run_male"), F.col("run_age_18_34")).alias("overlap_overall"),
    )


def events_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: per stored day of ``events.ts``, records and reach so far, with the overlap."""
    events = read_table(spark, data_dir, "events").select("ts", "user_id")
    return daily_reach(events, F.to_date("ts"))
