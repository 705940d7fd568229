"""User-table jobs: scan, validation, current profiles, validity history and profile-based segment reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions.audiences import defined_audiences, matching_names, segment_defs_rows
from reachkit.functions.timecols import utc_date
from reachkit.operators import profiles as prof
from reachkit.session import new_run_dir, spread_by
from reachkit.sources.tables import read_table
from reachkit.streaming.state import completed_keys, write_partition

SEGMENT_CSV_SCAN_SQL = "SELECT user_id, age_id, user_seg, updated_at, export_file FROM user_profiles"


def segment_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table with its declared schema, every stored row, values unchanged."""
    return read_table(spark, data_dir, "user_profiles").select(*prof.PROFILE_COLUMNS)


_BAD_LABELS = """
SELECT *, age_id IS NOT NULL AND age_id NOT IN ('12-17', '18-34', '35-49', '50-64', '65+') AS bad_age,
          user_seg IS NOT NULL AND user_seg NOT IN ('M', 'F') AS bad_gender
FROM user_profiles"""

USER_PROFILE_VALIDATE_SQL = f"""
SELECT user_id, updated_at, export_file, age_id, user_seg,
       CASE WHEN bad_age AND bad_gender THEN 'both' WHEN bad_age THEN 'age' ELSE 'gender' END AS problem
FROM ({_BAD_LABELS}) WHERE bad_age OR bad_gender
"""


def user_profile_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine user-table rows with labels outside the allowed sets; return the stored quarantine."""
    path = f"{out_dir or new_run_dir(spark, 'user_profile_validate')}/quarantine"
    prof.validate(read_table(spark, data_dir, "user_profiles")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_CURRENT_CTE = """
cur AS (
  SELECT user_id, age_id, user_seg, updated_at, export_file FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, export_file DESC,
                                 age_id DESC NULLS LAST, user_seg DESC NULLS LAST) AS rn
    FROM user_profiles WHERE user_id IS NOT NULL
  ) WHERE rn = 1
)"""

USER_PROFILE_UPSERT_SQL = f"WITH {_CURRENT_CTE} SELECT * FROM cur"


class ProfileStore:
    """A stored current-profile table plus the list of exports already merged into it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _version(self, name: str) -> int:
        """The latest published version of a table; 0 before the first."""
        return max(completed_keys(self.spark, f"{self.path}/{name}/published", "version"), default=0)

    def _folder(self, name: str, version: int) -> str:
        return f"{self.path}/{name}/versions/{version}"

    def _publish(self, name: str, version: int) -> None:
        """Makes a fully written version the current one. Until then readers and reruns use the one before."""
        write_partition(self.spark.createDataFrame([(version,)], "number int"), f"{self.path}/{name}/published", "version", version)

    def current(self) -> DataFrame:
        if version := self._version("current"):
            return self.spark.read.parquet(f"{self._folder('current', version)}/profiles").select(*prof.PROFILE_COLUMNS)
        return self.spark.createDataFrame([], "user_id bigint, age_id string, user_seg string, "
                                              "updated_at timestamp, export_file string")

    def _merged_exports(self) -> DataFrame:
        if version := self._version("current"):
            return self.spark.read.parquet(f"{self._folder('current', version)}/exports")
        return self.spark.createDataFrame([], "export_file string")

    def pending(self, rows: DataFrame) -> DataFrame:
        """Rows of exports that have not been merged yet."""
        return rows.join(self._merged_exports(), "export_file", "left_anti")

    def merge(self, rows: DataFrame) -> None:
        """Merge every not-yet-merged export: insert new users, replace older rows, log the exports.

        Profiles and log go to a new version, which is published last: a run that fails loses nothing.
        """
        new_rows = self.pending(rows).select(*prof.PROFILE_COLUMNS)
        version = self._version("current") + 1
        folder = self._folder("current", version)
        prof.merge_current(self.current(), new_rows).write.mode("overwrite").parquet(f"{folder}/profiles")
        self._merged_exports().union(new_rows.select("export_file")).distinct().write.mode("overwrite").parquet(f"{folder}/exports")
        self._publish("current", version)

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self._folder("history", self._version("history"))).select(*prof.HISTORY_COLUMNS)

    def merge_history(self, rows: DataFrame) -> None:
        """Fold export rows into the stored validity history (recomputing only touched users)."""
        version = self._version("history")
        merged = prof.merge_history(self.history(), rows) if version else prof.history(rows)
        merged.write.mode("overwrite").parquet(self._folder("history", version + 1))
        self._publish("history", version + 1)


def user_profile_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the user-table exports into a stored current-profile table (one row per user) and return it."""
    store = ProfileStore(spark, out_dir or new_run_dir(spark, "user_profile_upsert"))
    store.merge(read_table(spark, data_dir, "user_profiles"))
    return store.current()


_HISTORY_CTE = """
ver AS (
  SELECT user_id, updated_at, age_id, user_seg, export_file FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY export_file DESC,
                                 age_id DESC NULLS LAST, user_seg DESC NULLS LAST) AS rn
    FROM user_profiles WHERE user_id IS NOT NULL
  ) WHERE rn = 1
),
hist AS (
  SELECT user_id, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
         age_id, user_seg, export_file
  FROM ver
)"""

USER_PROFILE_HISTORY_SQL = f"""
WITH {_HISTORY_CTE}
SELECT user_id, valid_from, valid_to, age_id, user_seg, export_file, valid_to IS NULL AS is_current FROM hist
"""


def user_profile_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the stored validity history of each user's labels and return it."""
    store = ProfileStore(spark, out_dir or new_run_dir(spark, "user_profile_history"))
    store.merge_history(read_table(spark, data_dir, "user_profiles"))
    return store.history()


SEGMENT_SIZES_SQL = f"""
WITH {_CURRENT_CTE},
tot AS (SELECT count(DISTINCT user_id) AS users FROM user_profiles)
SELECT s.segment_name,
       CAST(count(c.user_id) AS BIGINT) AS members,
       CAST((SELECT users FROM tot) AS BIGINT) AS users,
       count(c.user_id) / (SELECT users FROM tot) AS share
FROM segment_defs s
LEFT JOIN cur c ON (s.attribute = 'age_id' AND c.age_id = s.match_value)
                OR (s.attribute = 'user_seg' AND c.user_seg = s.match_value)
GROUP BY s.segment_name
"""


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each defined segment by current profile, out of all profiled users."""
    defs = segment_defs_rows(read_table(spark, data_dir, "segment_defs"))
    preds = defined_audiences(defs)
    current = prof.current_profiles(read_table(spark, data_dir, "user_profiles"))
    row = current.agg(F.count(F.lit(1)).alias("users"),
                      *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"m{i}") for i, p in enumerate(preds.values())])
    rows = F.array(*[F.struct(F.lit(n).alias("segment_name"), F.col(f"m{i}").alias("members"))
                     for i, n in enumerate(preds)])
    out = row.select(F.col("users").cast("bigint"), F.inline(rows))
    return out.select("segment_name", "members", "users",
                      F.when(F.col("users") > 0, F.col("members") / F.col("users")).alias("share"))


VIEW_PROFILE_MISMATCH_SQL = f"""
WITH {_CURRENT_CTE},
v AS (SELECT DISTINCT view_id, user_id, user_seg, age_id FROM site_views WHERE user_id IS NOT NULL),
j AS (
  SELECT v.user_id,
         v.user_seg IS NOT NULL AND c.user_seg IS NOT NULL AND v.user_seg <> c.user_seg AS gm,
         v.age_id IS NOT NULL AND c.age_id IS NOT NULL AND v.age_id <> c.age_id AS am
  FROM v JOIN cur c ON c.user_id = v.user_id
)
SELECT user_id, count(*) AS views, count(*) FILTER (WHERE gm) AS gender_mismatch,
       count(*) FILTER (WHERE am) AS age_mismatch
FROM j GROUP BY user_id HAVING count(*) FILTER (WHERE gm OR am) > 0
"""


def view_profile_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose view labels disagree with their current profile, with counts of each kind.

    Views are first reduced to distinct view counts per (user, labels); only
    those few rows per user meet the profiles in the join.
    """
    views = read_table(spark, data_dir, "site_views").where(F.col("user_id").isNotNull())
    labelled = views.groupBy("user_id", "user_seg", "age_id").agg(F.count_distinct("view_id").alias("n"))
    current = prof.current_profiles(read_table(spark, data_dir, "user_profiles")).select(
        "user_id", F.col("user_seg").alias("p_seg"), F.col("age_id").alias("p_age"))
    j = labelled.join(current, "user_id")
    gm = F.col("user_seg").isNotNull() & F.col("p_seg").isNotNull() & (F.col("user_seg") != F.col("p_seg"))
    am = F.col("age_id").isNotNull() & F.col("p_age").isNotNull() & (F.col("age_id") != F.col("p_age"))
    per_user = j.groupBy("user_id").agg(
        F.sum("n").alias("views"), F.sum(F.when(gm, F.col("n")).otherwise(0)).alias("gender_mismatch"),
        F.sum(F.when(am, F.col("n")).otherwise(0)).alias("age_mismatch"))
    return per_user.where((F.col("gender_mismatch") > 0) | (F.col("age_mismatch") > 0)).select(
        "user_id", F.col("views").cast("bigint"), F.col("gender_mismatch").cast("bigint"),
        F.col("age_mismatch").cast("bigint"))


SEGMENT_MEMBERSHIP_EXACT_SQL = """
WITH m AS (
  SELECT DISTINCT s.segment_name, p.user_id
  FROM user_profiles p JOIN segment_defs s
    ON (s.attribute = 'user_seg' AND p.user_seg = s.match_value)
    OR (s.attribute = 'age_id' AND p.age_id = s.match_value)
  WHERE p.user_id IS NOT NULL
),
v AS (SELECT user_id, count(DISTINCT view_id) AS views FROM site_views WHERE user_id IS NOT NULL GROUP BY 1)
SELECT s.segment_name, CAST(count(v.user_id) AS BIGINT) AS users, CAST(coalesce(sum(v.views), 0) AS BIGINT) AS views
FROM segment_defs s LEFT JOIN m ON m.segment_name = s.segment_name LEFT JOIN v ON v.user_id = m.user_id
GROUP BY s.segment_name
"""


def segment_membership_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact viewers and views per defined segment when membership comes from the user table.

    A view id belongs to one user, so a segment's views are the sum of its
    members' distinct views: per-user view counts are joined to the (segment,
    user) memberships, never the views themselves.
    """
    defs = segment_defs_rows(read_table(spark, data_dir, "segment_defs"))
    preds = defined_audiences(defs)
    members = prof.memberships(read_table(spark, data_dir, "user_profiles"), preds)
    viewers = (read_table(spark, data_dir, "site_views").where(F.col("user_id").isNotNull())
               .groupBy("user_id").agg(F.count_distinct("view_id").alias("views")))
    per_seg = members.join(viewers, "user_id").groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"))
    names = spark.createDataFrame([(n,) for n in preds], "segment_name string")
    return names.join(per_seg, "segment_name", "left").select(
        "segment_name", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))


ASOF_SEGMENT_REACH_DAILY_SQL = f"""
WITH {_HISTORY_CTE},
v AS (SELECT user_id, arrival_ts, CAST(arrival_ts AS DATE) AS day FROM site_views),
days AS (SELECT DISTINCT day FROM v),
hit AS (
  SELECT v.day, v.user_id, h.age_id, h.user_seg
  FROM v JOIN hist h ON h.user_id = v.user_id AND h.valid_from <= v.arrival_ts
                    AND (h.valid_to IS NULL OR v.arrival_ts < h.valid_to)
),
seg AS (
  SELECT DISTINCT hit.day, s.segment_name, hit.user_id
  FROM hit JOIN segment_defs s
    ON (s.attribute = 'user_seg' AND hit.user_seg = s.match_value)
    OR (s.attribute = 'age_id' AND hit.age_id = s.match_value)
)
SELECT d.day, s.segment_name, CAST(count(seg.user_id) AS BIGINT) AS users
FROM days d CROSS JOIN segment_defs s
LEFT JOIN seg ON seg.day = d.day AND seg.segment_name = s.segment_name
GROUP BY d.day, s.segment_name
"""


def asof_segment_reach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct users per defined segment using the profile version in force at each view's arrival.

    On the days between a version's first and last, any view of the user counts, so
    one row per user and day is joined. Only on a version's first and last day do
    the views' times matter; those joins are on user and day, which spreads a heavy
    account over its days. Rows are dealt over many tasks before each join and count,
    so that no task sorts a large share of the views.
    """
    defs = segment_defs_rows(read_table(spark, data_dir, "segment_defs"))
    preds = defined_audiences(defs)
    views = read_table(spark, data_dir, "site_views").select("user_id", "arrival_ts")
    hits = views.where(F.col("user_id").isNotNull()).withColumn("day", utc_date("arrival_ts"))
    hist = prof.history(read_table(spark, data_dir, "user_profiles")).select(
        "user_id", "valid_from", "valid_to", "age_id", "user_seg",
        utc_date("valid_from").alias("first_day"), utc_date("valid_to").alias("last_day"))
    between = (spread_by(hits.select("user_id", "day").distinct(), "user_id").join(hist, "user_id")
               .where((F.col("day") > F.col("first_day")) & (F.col("last_day").isNull() | (F.col("day") < F.col("last_day")))))
    ends = hist.withColumn("day", F.explode(F.array_distinct(F.array("first_day", "last_day"))))
    at_ends = spread_by(hits, "user_id", "day").join(ends, ["user_id", "day"]).where(
        (F.col("arrival_ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("arrival_ts") < F.col("valid_to"))))
    matched = between.select("day", "user_id", "age_id", "user_seg").union(at_ends.select("day", "user_id", "age_id", "user_seg").distinct())
    per_seg = (spread_by(matched, "user_id", "day").select("day", "user_id", F.explode(matching_names(preds)).alias("segment_name"))
               .distinct().groupBy("day", "segment_name").agg(F.count(F.lit(1)).alias("users")))
    days = views.select(utc_date("arrival_ts").alias("day")).distinct()
    grid = days.withColumn("segment_name", F.explode(F.array(*[F.lit(n) for n in preds])))
    return grid.join(per_seg, ["day", "segment_name"], "left").select(
        "day", "segment_name", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


SITE_VIEW_LABEL_FILL_SQL = f"""
WITH {_HISTORY_CTE},
v AS (SELECT DISTINCT view_id, user_id, asset_id, arrival_ts, age_id, user_seg FROM site_views),
j AS (
  SELECT v.*, h.age_id AS pa, h.user_seg AS ps FROM v
  LEFT JOIN hist h ON h.user_id = v.user_id AND h.valid_from <= v.arrival_ts AND (h.valid_to IS NULL OR v.arrival_ts < h.valid_to)
),
u AS (
  SELECT *, coalesce(age_id IN ('12-17', '18-34', '35-49', '50-64', '65+'), false) AS va, coalesce(user_seg IN ('M', 'F'), false) AS vs,
         coalesce(pa IN ('12-17', '18-34', '35-49', '50-64', '65+'), false) AS ha, coalesce(ps IN ('M', 'F'), false) AS hs FROM j
)
SELECT view_id, user_id, asset_id, arrival_ts, CASE WHEN va THEN age_id WHEN ha THEN pa END AS age_id,
       CASE WHEN vs THEN user_seg WHEN hs THEN ps END AS user_seg,
       CASE WHEN va THEN 'view' WHEN ha THEN 'profile' ELSE 'none' END AS age_source,
       CASE WHEN vs THEN 'view' WHEN hs THEN 'profile' ELSE 'none' END AS gender_source
FROM u
"""


def fill_labels(views: DataFrame, profiles: DataFrame) -> DataFrame:
    """Views with unusable labels replaced by those of the profile in force when each view arrived.

    A user's versions, at most one for each export, come as one row, so every view finds at most one match and keeps
    its row. Views join on their user; adaptive execution splits a shared account's views over tasks.
    """
    once = views.select("view_id", "user_id", "asset_id", "arrival_ts", "age_id", "user_seg").dropDuplicates(["view_id"])
    version = F.struct("valid_from", "valid_to", F.col("age_id").alias("age"), F.col("user_seg").alias("seg"))
    by_user = prof.history(profiles).groupBy("user_id").agg(F.collect_list(version).alias("_versions"))
    joined = once.join(by_user, "user_id", "left")
    in_force = F.filter("_versions", lambda v: (v["valid_from"] <= F.col("arrival_ts")) & (v["valid_to"].isNull() | (F.col("arrival_ts") < v["valid_to"])))
    joined = joined.withColumn("_profile", F.get(in_force, F.lit(0)))

    def filled(own: str, theirs: str, usable: list[str], source: str) -> list:
        mine, other = F.col(own).isin(usable), F.col(f"_profile.{theirs}").isin(usable)
        return [F.when(mine, F.col(own)).when(other, F.col(f"_profile.{theirs}")).alias(own),
                F.when(mine, "view").when(other, "profile").otherwise("none").alias(source)]

    age, age_source = filled("age_id", "age", prof.ALLOWED_AGE_BANDS, "age_source")
    seg, gender_source = filled("user_seg", "seg", prof.ALLOWED_GENDERS, "gender_source")
    return joined.select("view_id", "user_id", "asset_id", "arrival_ts", age, seg, age_source, gender_source)


def site_view_label_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site view once, its unusable age and gender labels filled from the user's profile at that time."""
    return fill_labels(read_table(spark, data_dir, "site_views"), read_table(spark, data_dir, "user_profiles"))
