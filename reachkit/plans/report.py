"""The counting job's report table, per hourly batch, method and segment.

Rows: ``batch_hour, method ('approx' | 'exact'), segment, records, users_batch,
users_overall``. Segments are 'all', 'male', 'age_18_34' and the overlap
'male&age_18_34', whose users_overall counts users in both running sets
(records and users_batch are NULL for it). Every hour from the first to the last
with rows gets rows. The table is written partitioned by batch: one folder per hourly batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions.audiences import OVERLAP, standard_audiences
from reachkit.functions.timecols import utc_hour
from reachkit.operators import exact
from reachkit.operators import sketches as hll
from reachkit.operators.calendar import hour_calendar, with_names
from reachkit.session import new_run_dir
from reachkit.sources.tables import read_table

AUDIENCES = ["all", "male", "age_18_34"]
# Stored layout: folders ``batch=<hours since the epoch>`` (an integer, so folder names do not depend
# on any session time zone), with ``batch_hour`` kept as an instant inside the files.
REPORT_SCHEMA = ("batch_hour timestamp, method string, segment string, records bigint, users_batch bigint, "
                 "users_overall bigint, batch bigint")
REPORT_COLUMNS = ["batch_hour", "method", "segment", "records", "users_batch", "users_overall"]
# Parallel writers for the report; each batch folder is written by exactly one of them.
REPORT_WRITE_TASKS = 64


def _records(views: DataFrame) -> DataFrame:
    preds = standard_audiences()
    # Anonymous rows count nowhere, whatever their labels.
    wide = views.where(F.col("user_id").isNotNull()).groupBy(utc_hour("arrival_ts").alias("batch_hour")).agg(
        *[F.count_if(p).alias(f"r_{n}") for n, p in preds.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("segment"), F.col(f"r_{n}").alias("records")) for n in preds])
    return wide.select("batch_hour", F.inline(rows))


def exact_report(views: DataFrame) -> DataFrame:
    flags = exact.user_batch_flags(views, utc_hour("arrival_ts"), standard_audiences(), batch_name="batch")
    per_batch = exact.distinct_per_batch(flags, AUDIENCES, "batch").withColumnRenamed("users", "users_batch")
    first = exact.first_seen(flags, AUDIENCES, "batch")
    first = first.unionByName(exact.overlap_entries(first, "male", "age_18_34", OVERLAP))
    news = exact.new_per_batch(first)
    grid = with_names(hour_calendar(views.select(utc_hour("arrival_ts").alias("batch")), "batch", "batch"),
                      AUDIENCES + [OVERLAP])
    out = grid.join(per_batch, ["batch", "audience"], "left").join(news, ["batch", "audience"], "left")
    out = exact.running_sum(out, "new_users", "users_overall")
    is_overlap = F.col("audience") == OVERLAP
    return out.select(
        F.col("batch").alias("batch_hour"), F.lit("exact").alias("method"), F.col("audience").alias("segment"),
        F.when(~is_overlap, F.coalesce("users_batch", F.lit(0))).cast("bigint").alias("users_batch"),
        "users_overall")


def approx_report(views: DataFrame, lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    sk = hll.sketch_by(views, [utc_hour("arrival_ts").alias("batch_hour")], standard_audiences(), lg_k=lg_k)
    grid = with_names(hour_calendar(views.select(utc_hour("arrival_ts").alias("batch_hour"))), AUDIENCES)
    run = hll.running(grid.join(sk.select("batch_hour", "audience", "sketch"), ["batch_hour", "audience"], "left"),
                      ["audience"], "batch_hour")
    singles = run.select("batch_hour", F.col("audience").alias("segment"),
                         hll.estimate("sketch").alias("users_batch"), hll.estimate("overall_sketch").alias("users_overall"))
    wide = run.groupBy("batch_hour").agg(
        F.first(F.when(F.col("audience") == "male", F.col("overall_sketch")), ignorenulls=True).alias("m"),
        F.first(F.when(F.col("audience") == "age_18_34", F.col("overall_sketch")), ignorenulls=True).alias("a"))
    both = wide.select("batch_hour", F.lit(OVERLAP).alias("segment"), F.lit(None).cast("bigint").alias("users_batch"),
                       hll.overlap(F.col("m"), F.col("a")).alias("users_overall"))
    return singles.unionByName(both).withColumn("method", F.lit("approx"))


def reach_report(views: DataFrame, methods: tuple[str, ...] = ("approx", "exact"),
                 lg_k: int = hll.DEFAULT_LG_K) -> DataFrame:
    """Report rows for the chosen methods; records are exact row counts in both."""
    parts = []
    if "exact" in methods:
        parts.append(exact_report(views))
    if "approx" in methods:
        parts.append(approx_report(views, lg_k))
    if not parts:
        raise ValueError("choose at least one of 'approx' and 'exact'")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    joined = rows.join(_records(views), ["batch_hour", "segment"], "left")
    counted = F.when(F.col("segment") != OVERLAP, F.coalesce("records", F.lit(0)))
    return joined.withColumn("records", counted.cast("bigint")).select(*REPORT_COLUMNS)


def batch_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 methods: tuple[str, ...] = ("approx", "exact")) -> DataFrame:
    """Build the hourly report, write it partitioned by batch, and return the stored table."""
    views = read_table(spark, data_dir, "site_views").select("arrival_ts", "user_id", "user_seg", "age_id")
    path = f"{out_dir or new_run_dir(spark, 'batch_report')}/report"
    report = reach_report(views, methods)
    # An explicit task count: adaptive execution would otherwise fold this small table into one
    # or two tasks, each writing hundreds of batch folders one after another.
    keyed = report.withColumn("batch", F.floor(F.unix_seconds("batch_hour") / F.lit(3600)).cast("bigint"))
    keyed.repartition(REPORT_WRITE_TASKS, "batch").write.mode("overwrite").partitionBy("batch").parquet(path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)
