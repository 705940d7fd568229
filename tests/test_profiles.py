"""Current profiles and histories: order-free, idempotent merges that match a full rebuild."""

from pyspark.sql import functions as F

from reachkit.operators import profiles as prof
from reachkit.plans.profiles import ProfileStore


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_is_order_free_and_idempotent(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/user_profiles.parquet")
    exports = sorted(r[0] for r in rows.select("export_file").distinct().collect())
    want = rows_of(prof.current_profiles(rows), prof.PROFILE_COLUMNS)
    forward = ProfileStore(spark, f"{scratch}/fwd")
    for e in exports:
        forward.merge(rows.where(F.col("export_file") == e))
    backward = ProfileStore(spark, f"{scratch}/bwd")
    for e in reversed(exports):
        backward.merge(rows.where(F.col("export_file") == e))
    backward.merge(rows.where(F.col("export_file") == exports[0]))
    assert rows_of(forward.current(), prof.PROFILE_COLUMNS) == want
    assert rows_of(backward.current(), prof.PROFILE_COLUMNS) == want
    doubled = prof.current_profiles(rows.unionByName(rows))
    assert rows_of(doubled, prof.PROFILE_COLUMNS) == want


def test_history_merge_matches_rebuild(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/user_profiles.parquet")
    exports = sorted(r[0] for r in rows.select("export_file").distinct().collect())
    store = ProfileStore(spark, scratch)
    for e in exports:
        store.merge_history(rows.where(F.col("export_file") == e))
    want = rows_of(prof.history(rows), prof.HISTORY_COLUMNS)
    assert rows_of(store.history(), prof.HISTORY_COLUMNS) == want
    current = store.history().where("is_current").select("user_id", "age_id", "user_seg", F.col("valid_from").alias(
        "updated_at"), "export_file")
    assert rows_of(current, prof.PROFILE_COLUMNS) == rows_of(prof.current_profiles(rows), prof.PROFILE_COLUMNS)


def test_tie_rules(spark):
    # Made-up rows: same user and time, different exports and labels.
    rows = spark.createDataFrame([
        (1, "18-34", "M", "2026-01-01 00:00:00", "a.csv"),
        (1, "35-49", "F", "2026-01-01 00:00:00", "b.csv"),
        (2, None, "M", "2026-01-01 00:00:00", "a.csv"),
        (2, "18-34", None, "2026-01-01 00:00:00", "a.csv"),
        (3, "18-34", "M", "2026-01-02 00:00:00", "a.csv"),
        (3, "65+", "F", "2026-01-01 00:00:00", "z.csv"),
    ], "user_id bigint, age_id string, user_seg string, updated_at string, export_file string").withColumn(
        "updated_at", F.to_timestamp("updated_at"))
    cur = {r.user_id: (r.age_id, r.user_seg, r.export_file) for r in prof.current_profiles(rows).collect()}
    assert cur == {1: ("35-49", "F", "b.csv"), 2: ("18-34", None, "a.csv"), 3: ("18-34", "M", "a.csv")}


def test_validate_flags(spark):
    # Made-up label variants as they appear in dirty exports.
    rows = spark.createDataFrame([
        (1, "18-34", "M"), (2, "18–34", "M"), (3, "18-34", "male"), (4, " 35-49", " M"),
        (5, None, None), (6, "unknown", "F"), (7, "65+", "F "),
    ], "user_id bigint, age_id string, user_seg string").withColumn("updated_at", F.current_timestamp()) \
        .withColumn("export_file", F.lit("x.csv"))
    got = {r.user_id: r.problem for r in prof.validate(rows).collect()}
    assert got == {2: "age", 3: "gender", 4: "both", 6: "age", 7: "gender"}
