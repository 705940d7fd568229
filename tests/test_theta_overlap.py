"""Overlaps from theta sketches: exact for small sets, and closer than HyperLogLog for small overlaps of large ones."""

import pytest
from pyspark.sql import functions as F

from reachkit.operators import sketches as hll
from reachkit.operators import theta
from reachkit.plans import segment_overlap, theta_overlap, view_counts


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_sets_held_whole_are_counted_exactly(spark, any_dir):
    want = segment_overlap.segment_overlap_matrix(spark, any_dir)
    got = theta_overlap.segment_overlap_theta(spark, any_dir, lg_k=16)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    want = view_counts.exact_overlap(spark, any_dir).select("day", "male_overall", "age_18_34_overall", "overlap_overall")
    got = theta_overlap.running_overlap_theta(spark, any_dir, lg_k=16)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_small_overlaps_are_closer_than_by_hyperloglog(spark):
    # Made-up ids: 20 pairs of sets with 50,000 users each, of whom 500 are in both.
    ids = spark.range(0, 20 * 99_500).select(F.floor(F.col("id") / 99_500).alias("pair"), F.col("id"), (F.col("id") % 99_500).alias("at"))
    first, second = F.when(F.col("at") < 50_000, F.col("id")), F.when(F.col("at") >= 49_500, F.col("id"))
    rows = ids.groupBy("pair").agg(F.theta_sketch_agg(first, 12).alias("a"), F.theta_sketch_agg(second, 12).alias("b"),
                                   F.hll_sketch_agg(first, 12).alias("x"), F.hll_sketch_agg(second, 12).alias("y"))
    theta_error, hll_error = rows.agg(F.avg(F.abs(theta.shared("a", "b") - 500)),
                                      F.avg(F.abs(hll.overlap(F.col("x"), F.col("y")) - 500))).first()
    assert theta_error < 200 and theta_error < hll_error / 2


def test_days_outside_the_span_and_segments_without_viewers(spark, sf001):
    none = theta_overlap.segment_overlap_theta(spark, sf001, "2030-01-01", "2030-01-02").collect()
    assert len(none) == 21 and all((r.users_a, r.users_b, r.both, r.jaccard) == (0, 0, 0, None) for r in none)
    week = {(r.segment_a, r.segment_b): r for r in theta_overlap.segment_overlap_theta(spark, sf001, "2026-03-05", "2026-03-11").collect()}
    whole = {(r.segment_a, r.segment_b): r for r in theta_overlap.segment_overlap_theta(spark, sf001).collect()}
    assert 0 < week["female", "male"].users_a < whole["female", "male"].users_a
