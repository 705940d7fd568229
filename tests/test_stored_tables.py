"""Stored tables that are used again: failed writes, later days, filters left alone, and restarted streams."""

import pytest
from pyspark.sql import functions as F

from reachkit.functions.lines import fields
from reachkit.plans import bloom_jobs, report, segment_overlap, sketch_reach
from reachkit.plans.profiles import ProfileStore


def test_failed_profile_merge_loses_nothing(spark, sf001, scratch, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/user_profiles.parquet")
    first = rows.agg(F.min("export_file")).first()[0]
    store = ProfileStore(spark, scratch)
    store.merge(rows.where(F.col("export_file") == first))
    before = store.current().count()
    with monkeypatch.context() as m:
        m.setattr(ProfileStore, "_publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(rows)
    assert store.current().count() == before
    store.merge(rows)
    assert store.current().count() == rows.select("user_id").distinct().count()


def test_later_days_join_the_stored_state(spark, sf001, scratch):
    views = spark.read.parquet(f"{sf001}/site_views.parquet")
    days = [r[0] for r in views.select(F.to_date("arrival_ts")).distinct().orderBy(F.to_date("arrival_ts")).collect()]
    for name, last in (("a", 1), ("b", 3)):
        views.where(F.to_date("arrival_ts") <= days[last]).write.parquet(f"{scratch}/{name}/site_views.parquet")
    for name, n in (("a", 2), ("b", 4)):
        got = sketch_reach.reach_state_backfill(spark, f"{scratch}/{name}", out_dir=f"{scratch}/out")
        assert got.select("day").distinct().count() == n


def test_loading_leaves_stored_filters_alone(spark, sf001, scratch):
    bloom_jobs.bloom_save(spark, sf001, scratch)
    files = lambda: {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/bloom_filters").select(
        F.concat("path", F.col("modificationTime").cast("string"))).collect()}
    before = files()
    assert bloom_jobs.bloom_load(spark, sf001, scratch).where("members != members_reported").count() == 0
    assert files() == before


def test_report_counts_no_records_in_empty_hours(spark, data_root, scratch):
    rows = report.batch_report(spark, f"{data_root}/sf0.001", scratch)
    assert rows.where("records = 0").count() > 0
    assert rows.where("records is null").select("segment").distinct().count() == 1


def test_long_runs_of_separators(spark):
    row = spark.range(1).select(F.concat(F.lit("1;2"), F.repeat(F.lit(";"), 26000), F.lit("x"), F.repeat(F.lit(";"), 26000)).alias("t"))
    assert row.select(F.size(fields(F.col("t")))).first()[0] == 26002


def test_all_segments_against_exact_counts(spark, sf001):
    names = [r[0] for r in spark.read.parquet(f"{sf001}/segment_defs.parquet").select("segment_name").orderBy("segment_name").collect()]
    got = {r.combo: r for r in segment_overlap.multi_segment_overlap_approx(spark, sf001, names).collect()}
    assert len(got) == 2 ** len(names) - 1
    users = spark.read.parquet(f"{sf001}/site_views.parquet").select("user_id").distinct().where("user_id is not null").count()
    for r in segment_overlap.segment_overlap_matrix(spark, sf001).collect():
        pair = got["&".join(sorted((r.segment_a, r.segment_b)))]
        assert pair.size == 2 and abs(pair.users_est - r.both) <= 0.06 * users
