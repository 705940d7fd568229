"""Approximate reach from HyperLogLog sketches over landed site views.

Daily sketches per audience are built in one scan and stored as a table
partitioned by day with their precision. Weekly figures, arbitrary date ranges,
rolling windows and the streaming job's running state are all answered by
merging stored sketches, never by rereading views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.functions.audiences import standard_audiences
from reachkit.functions.timecols import utc_date, utc_hour, week_monday
from reachkit.operators import exact
from reachkit.operators import sketches as hll
from reachkit.operators.calendar import day_calendar, with_names
from reachkit.session import new_run_dir
from reachkit.streaming.state import completed_keys, write_partition
from reachkit.sources.tables import read_table

AUDIENCES = ["all", "male", "age_18_34"]
SKETCH_COLUMNS = ["day", "audience", "sketch", "lg_k"]


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id", "user_seg", "age_id")


def approx_distinct_batch(spark: SparkSession, data_dir: str, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users per hourly batch (0 for an hour of anonymous rows only)."""
    views = _views(spark, data_dir)
    return views.groupBy(utc_hour("arrival_ts").alias("batch_hour")).agg(
        hll.estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_est"))


def approx_distinct_segment(spark: SparkSession, data_dir: str, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users per hourly batch and audience, all audiences from one scan."""
    sk = hll.sketch_by(_views(spark, data_dir), [utc_hour("arrival_ts").alias("batch_hour")],
                       standard_audiences(), lg_k=lg_k)
    return sk.select("batch_hour", "audience", hll.estimate("sketch").alias("users_est"))


def daily_sketches(views: DataFrame, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """One sketch per (UTC day with rows, audience); empty audiences get an empty sketch."""
    return hll.sketch_by(views, [utc_date("arrival_ts").alias("day")], standard_audiences(), lg_k=lg_k).select(
        *SKETCH_COLUMNS)


def store_sketches(sketch_df: DataFrame, path: str) -> None:
    """Write sketches partitioned by day; rewriting a day replaces only that day's partition."""
    (sketch_df.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def load_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("audience string, sketch binary, lg_k int, day date").parquet(path).select(
        *SKETCH_COLUMNS)


def build_stored_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          lg_k: int = hll.DEFAULT_LG_K, rebuild: bool = False) -> str:
    """The daily sketch store under ``out_dir``, one for each precision; days it lacks are added from the views.

    Pass ``rebuild=True`` to rescan the views and replace every stored day, for example after late arrivals.
    """
    name = "daily_sketches" if lg_k == hll.DEFAULT_LG_K else f"daily_sketches_{lg_k}"
    path = f"{out_dir or new_run_dir(spark, 'daily_sketches')}/{name}"
    views = _views(spark, data_dir)
    days = [] if rebuild or out_dir is None else completed_keys(spark, path, "day")
    if days:
        views = views.where(~utc_date("arrival_ts").isin(days))
    store_sketches(daily_sketches(views, lg_k), path)
    return path


def hll_sketch_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Build and store daily sketches per audience; return each stored sketch's estimate."""
    stored = load_sketches(spark, build_stored_sketches(spark, data_dir, out_dir, lg_k, rebuild=True))
    return stored.select("day", "audience", "lg_k", hll.estimate("sketch").alias("users_est"))


def hll_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly (Monday-start) distinct users per audience by merging the stored daily sketches."""
    stored = load_sketches(spark, build_stored_sketches(spark, data_dir, out_dir))
    weekly = hll.merge(stored.withColumn("week_start", week_monday("day")), ["week_start", "audience"])
    return weekly.select("week_start", "audience", hll.estimate("sketch").alias("users_est"))


def approx_reach_date_range(spark: SparkSession, data_dir: str, start_day: str | None = None,
                            end_day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Distinct users per audience for an inclusive date range, from the stored daily sketches.

    Without bounds the range is the whole span. Every audience gets a row, with
    0 users and 0 days for a range without rows.
    """
    stored = load_sketches(spark, build_stored_sketches(spark, data_dir, out_dir))
    cond = F.lit(True)
    if start_day is not None:
        cond = cond & (F.col("day") >= F.to_date(F.lit(start_day)))
    if end_day is not None:
        cond = cond & (F.col("day") <= F.to_date(F.lit(end_day)))
    in_range = stored.where(cond)
    merged = in_range.groupBy("audience").agg(F.hll_union_agg("sketch").alias("sketch"),
                                              F.count_distinct("day").alias("days"))
    names = spark.createDataFrame([(a,) for a in AUDIENCES], "audience string")
    return names.join(merged, "audience", "left").select(
        "audience", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        hll.estimate("sketch").alias("users_est"))


def _daily_running(views: DataFrame, lg_k: int) -> DataFrame:
    """Calendar-complete daily and running sketches per audience."""
    daily = daily_sketches(views, lg_k)
    # The calendar comes from a one-column min/max scan, so the sketch aggregate runs once.
    grid = with_names(day_calendar(views.select(utc_date("arrival_ts").alias("day"))), AUDIENCES)
    filled = grid.join(daily.select("day", "audience", "sketch"), ["day", "audience"], "left")
    return hll.running(filled, ["audience"], "day")


def approx_distinct_running(spark: SparkSession, data_dir: str, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Per day and audience: estimated users that day and from the first day through this one."""
    run = _daily_running(_views(spark, data_dir), lg_k)
    return run.select("day", "audience", hll.estimate("sketch").alias("users_day"),
                      hll.estimate("overall_sketch").alias("users_overall"))


def approx_overlap(spark: SparkSession, data_dir: str, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Per day: estimated male and 18-34 running sets and the users in both."""
    run = _daily_running(_views(spark, data_dir), lg_k)
    wide = run.groupBy("day").agg(
        F.first(F.when(F.col("audience") == "male", F.col("overall_sketch")), ignorenulls=True).alias("m"),
        F.first(F.when(F.col("audience") == "age_18_34", F.col("overall_sketch")), ignorenulls=True).alias("a"))
    return wide.select("day", hll.estimate("m").alias("male_overall"), hll.estimate("a").alias("age_18_34_overall"),
                       hll.overlap(F.col("m"), F.col("a")).alias("overlap_overall"))


def rolling_7day_reach(spark: SparkSession, data_dir: str, window_days: int = 7,
                       lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users over the trailing ``window_days`` days, by merging daily sketches."""
    views = _views(spark, data_dir).select("arrival_ts", "user_id")
    daily = views.groupBy(utc_date("arrival_ts").alias("day")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    filled = day_calendar(views.select(utc_date("arrival_ts").alias("day"))).join(daily, "day", "left")
    w = Window.orderBy("day").rowsBetween(-(window_days - 1), Window.currentRow)
    return filled.select("day", hll.estimate(F.hll_union_agg("sk").over(w)).alias("users_7d"))


def reach_rollup_asset_day(spark: SparkSession, data_dir: str, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Views and estimated users per (day, asset), per day, per asset and overall.

    The finest level is aggregated once; coarser levels add view counts (a view id
    belongs to exactly one day and asset) and union user sketches, so a user
    seen on several assets or days counts once in every roll-up. Views and users
    have an aggregate each: together with a distinct count, every view id would
    carry a sketch of its own through the shuffle.
    """
    views = read_table(spark, data_dir, "site_views").select(
        "view_id", "user_id", "asset_id", utc_date("arrival_ts").alias("day"))
    counts = views.groupBy("day", "asset_id").agg(F.count_distinct("view_id").alias("views"))
    users = views.groupBy("day", "asset_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    finest = counts.unionByName(users, allowMissingColumns=True)
    cube = finest.cube("day", "asset_id").agg(F.sum("views").alias("views"), F.hll_union_agg("sk").alias("sk"))
    return cube.select("day", "asset_id", F.col("views").cast("bigint"), hll.estimate("sk").alias("users_est"))


# Precisions Spark's HLL sketches accept.
MIN_LG_K, MAX_LG_K = 4, 21


def hll_precision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate and relative error against the exact distinct count for every precision.

    One pass builds every precision's sketch; the exact count is a separate distinct count.
    """
    ids = read_table(spark, data_dir, "site_views").select("user_id").where(F.col("user_id").isNotNull())
    ks = list(range(MIN_LG_K, MAX_LG_K + 1))
    # The exact count is its own distinct count (spread over reducers by id); the sketches are a
    # two-level global aggregate, so no task receives every map task's partial sketch.
    exact = ids.distinct().count()
    row = hll.global_sketches(ids, {f"s{k}": F.col("user_id") for k in ks}, lg_ks={f"s{k}": k for k in ks})
    rows = F.array(*[F.struct(F.lit(k).alias("lg_k"), hll.estimate(F.col(f"s{k}")).alias("estimate")) for k in ks])
    out = row.select(F.lit(exact).cast("bigint").alias("exact"), F.inline(rows))
    return out.select("lg_k", "exact", "estimate",
                      F.when(F.col("exact") > 0, (F.col("estimate") - F.col("exact")) / F.col("exact")).alias(
                          "rel_error"))


def reach_state_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_days: int | None = None, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Rebuild the running sketch state day by day from landed views, resumable.

    One scan stores the sketches of days not stored yet; then each day's state is the previous
    day's state merged with that day's sketch, written before the next day
    starts. A rerun with the same ``out_dir`` resumes after the last completed
    day; ``max_days`` limits how many days one run completes.
    """
    base = out_dir or new_run_dir(spark, "reach_state_backfill")
    daily_path = build_stored_sketches(spark, data_dir, base, lg_k)
    state_path = f"{base}/state"
    daily = load_sketches(spark, daily_path)
    # The list of days is the calendar of the span: one small row per day.
    days = [r[0] for r in day_calendar(daily).orderBy("day").collect()]
    with_rows = set(completed_keys(spark, daily_path, "day"))
    done = set(completed_keys(spark, state_path, "day"))
    todo = [d for d in days if d not in done]
    if max_days is not None:
        todo = todo[:max_days]
    part_schema = "audience string, sketch binary, lg_k int"
    for day in todo:
        prev = [d for d in days if d < day and d in done]
        # Each step reads just two partition folders: the day's sketches and the previous state.
        parts = []
        if day in with_rows:
            parts.append(spark.read.schema(part_schema).parquet(f"{daily_path}/day={day.isoformat()}"))
        if prev:
            parts.append(spark.read.schema(part_schema).parquet(f"{state_path}/day={prev[-1].isoformat()}"))
        merged = parts[0].select("audience", "sketch")
        for extra in parts[1:]:
            merged = merged.unionByName(extra.select("audience", "sketch"))
        # A few sketch rows per day: one partition, so the merge needs no shuffle. The first
        # calendar day has rows, so every audience is present from then on.
        state = hll.merge(merged.coalesce(1), ["audience"]).select("audience", "sketch", F.lit(lg_k).alias("lg_k"))
        write_partition(state, state_path, "day", day.isoformat())
        done.add(day)
    state = load_sketches(spark, state_path).select("day", "audience", F.col("sketch").alias("overall"))
    joined = state.join(daily.select("day", "audience", "sketch"), ["day", "audience"], "left")
    both = joined.groupBy("day").agg(
        F.first(F.when(F.col("audience") == "male", F.col("overall")), ignorenulls=True).alias("m"),
        F.first(F.when(F.col("audience") == "age_18_34", F.col("overall")), ignorenulls=True).alias("a"))
    return joined.join(both, "day").select(
        "day", "audience", hll.estimate("sketch").alias("users_day"), hll.estimate("overall").alias("users_overall"),
        F.when(F.col("audience") == "all", hll.overlap(F.col("m"), F.col("a"))).alias("overlap_overall"))


def reach_estimate_error(spark: SparkSession, data_dir: str, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Daily quality monitor of the approximate method: estimated against exact running reach per audience.

    One row per day and audience with the exact users since the first day, the
    sketch estimate, and the relative error (NULL when the exact count is 0).
    Both figures come from the same per-(day, user) reduction of the views.
    """
    views = _views(spark, data_dir)
    flags = exact.user_batch_flags(views, utc_date("arrival_ts"), standard_audiences(), batch_name="batch")
    first = exact.first_seen(flags, AUDIENCES, "batch")
    news = exact.new_per_batch(first)
    grid = with_names(day_calendar(views.select(utc_date("arrival_ts").alias("day"))), AUDIENCES).withColumnRenamed(
        "day", "batch")
    counted = exact.running_sum(grid.join(news, ["batch", "audience"], "left"), "new_users", "exact_overall")
    est = _daily_running(views, lg_k).select(F.col("day").alias("batch"), "audience",
                                              hll.estimate("overall_sketch").alias("estimate"))
    out = counted.join(est, ["batch", "audience"], "left")
    return out.select(
        F.col("batch").alias("day"), "audience", F.col("exact_overall").alias("exact_users"),
        F.coalesce("estimate", F.lit(0)).cast("bigint").alias("estimated_users"),
        F.when(F.col("exact_overall") > 0,
               (F.col("estimate") - F.col("exact_overall")) / F.col("exact_overall")).alias("rel_error"))
