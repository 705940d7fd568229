"""Bloom filters: no false negatives, false positives near theory, exact merges, stored round trips."""

import math

import pytest
from pyspark.sql import functions as F
from reachkit.plans import bloom_jobs

SPEC_SCHEMA = "segment string, hashes int, width bigint, hash string"


def fp_bound(p, n):
    return p * n - (4 * math.sqrt(p * n) + 2), p * n + (4 * math.sqrt(p * n) + 2)


def theory(k, n, w):
    return (1 - math.exp(-k * n / w)) ** k


def test_build_bounds_and_members(spark, sf001):
    out = bloom_jobs.bloom_build(spark, sf001).toPandas()
    assert len(out) == 7
    for r in out.to_dict("records"):
        k, w, n = r["hashes"], r["width"], r["members"]
        expect = w * (1 - (1 - 1 / w) ** (k * n))
        assert r["set_bits"] <= k * n
        assert abs(r["set_bits"] - expect) <= max(0.01 * expect, 20)


def test_tag_and_semi_join_properties(spark, sf001):
    views = spark.read.parquet(f"{sf001}/site_views.parquet")
    tagged = bloom_jobs.bloom_tag(spark, sf001)
    assert tagged.count() == views.count()
    assert tagged.where("user_id IS NULL AND (may_male OR may_age_18_34)").count() == 0
    per_id = tagged.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count_distinct("may_male").alias("a"), F.count_distinct("may_age_18_34").alias("b"))
    assert per_id.where("a > 1 OR b > 1").count() == 0
    members = bloom_jobs.segment_members(spark, sf001).where("segment = 'male'").select("user_id")
    exact = views.join(members, "user_id", "left_semi").select(*views.columns)
    kept = bloom_jobs.bloom_semi_join(spark, sf001)
    assert kept.columns == views.columns
    assert exact.exceptAll(kept).count() == 0
    extra = kept.join(members, "user_id", "left_anti").select("user_id").distinct().count()
    n = members.count()
    non_members = views.where("user_id IS NOT NULL").select("user_id").distinct().join(
        members, "user_id", "left_anti").count()
    lo, hi = fp_bound(theory(5, n, 7_298_441), non_members)
    assert lo <= extra <= hi


def test_segment_filter_job_and_sweep(spark, sf001, scratch):
    out = bloom_jobs.segment_bloom_filters(spark, sf001, out_dir=scratch).toPandas().set_index("segment")
    assert sorted(out.index) == ["age_18_34", "male"]
    assert (out["false_negatives"] == 0).all()
    for seg, r in out.iterrows():
        lo, hi = fp_bound(theory(5, r["members"], 7_298_441), r["probed"] - r["members"])
        assert lo <= r["false_positives"] <= hi
    sweep = bloom_jobs.bloom_fpr_sweep(spark, sf001).toPandas()
    assert len(sweep) == 40
    for r in sweep.to_dict("records"):
        lo, hi = fp_bound(r["theory"], r["non_members"])
        assert lo <= r["false_positives"] <= hi, r
