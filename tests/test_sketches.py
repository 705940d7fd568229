"""Sketch estimates against exact counts (within 5%, or 2 under 100), and the laws of merging."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reachkit.operators import sketches as hll
from reachkit.plans import segment_overlap, sketch_reach, view_counts
from tests.conftest import duck_for


def close(est, exact, rel=0.05, small=100, slack=2):
    if exact < small:
        return abs(est - exact) <= slack
    return abs(est - exact) <= rel * exact


def by_key(pdf, keys):
    return {tuple(r[k] for k in keys): r for r in pdf.to_dict("records")}


@pytest.fixture(scope="module")
def exact_running(spark, sf001):
    return by_key(view_counts.exact_distinct_running(spark, sf001).toPandas(), ["day", "audience"])


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_running_within_bounds(spark, any_dir):
    exact_running = by_key(view_counts.exact_distinct_running(spark, any_dir).toPandas(), ["day", "audience"])
    got = sketch_reach.approx_distinct_running(spark, any_dir).toPandas()
    assert len(got) == len(exact_running)
    for r in got.to_dict("records"):
        e = exact_running[(r["day"], r["audience"])]
        assert close(r["users_day"], e["users_day"]), r
        assert close(r["users_overall"], e["users_overall"]), r


def test_state_backfill_matches_running_and_resumes(spark, sf001, exact_running, scratch):
    full = sketch_reach.reach_state_backfill(spark, sf001, out_dir=f"{scratch}/a").toPandas()
    # Stop after 11 days, then resume twice; the result must not depend on where runs stopped.
    sketch_reach.reach_state_backfill(spark, sf001, out_dir=f"{scratch}/b", max_days=11)
    sketch_reach.reach_state_backfill(spark, sf001, out_dir=f"{scratch}/b", max_days=7)
    resumed = sketch_reach.reach_state_backfill(spark, sf001, out_dir=f"{scratch}/b").toPandas()
    key = ["day", "audience"]
    pd.testing.assert_frame_equal(full.sort_values(key).reset_index(drop=True),
                                  resumed.sort_values(key).reset_index(drop=True))
    # Rerunning a completed day changes nothing.
    again = sketch_reach.reach_state_backfill(spark, sf001, out_dir=f"{scratch}/b").toPandas()
    pd.testing.assert_frame_equal(resumed.sort_values(key).reset_index(drop=True),
                                  again.sort_values(key).reset_index(drop=True))
    for r in full.to_dict("records"):
        e = exact_running[(r["day"], r["audience"])]
        assert close(r["users_overall"], e["users_overall"]), r
        assert (r["overlap_overall"] is None or pd.isna(r["overlap_overall"])) == (r["audience"] != "all")


def test_approx_overlap_within_union_bound(spark, any_dir):
    exact = by_key(view_counts.exact_overlap(spark, any_dir).toPandas(), ["day"])
    for r in sketch_reach.approx_overlap(spark, any_dir).toPandas().to_dict("records"):
        e = exact[(r["day"],)]
        union = e["male_overall"] + e["age_18_34_overall"] - e["overlap_overall"]
        assert close(r["male_overall"], e["male_overall"])
        assert close(r["age_18_34_overall"], e["age_18_34_overall"])
        assert abs(r["overlap_overall"] - e["overlap_overall"]) <= 0.05 * union
        assert 0 <= r["overlap_overall"] <= min(r["male_overall"], r["age_18_34_overall"])


def test_batch_and_segment_estimates(spark, any_dir):
    exact = by_key(view_counts.exact_distinct_segment(spark, any_dir).toPandas(), ["batch_hour", "audience"])
    got = sketch_reach.approx_distinct_segment(spark, any_dir).toPandas()
    assert len(got) == len(exact)
    for r in got.to_dict("records"):
        assert close(r["users_est"], exact[(r["batch_hour"], r["audience"])]["users"])
    per_hour = by_key(view_counts.exact_distinct_batch(spark, any_dir).toPandas(), ["batch_hour"])
    for r in sketch_reach.approx_distinct_batch(spark, any_dir).toPandas().to_dict("records"):
        assert close(r["users_est"], per_hour[(r["batch_hour"],)]["users"])


def test_weekly_merge_and_date_range(spark, sf001):
    con = duck_for(sf001)
    weekly = con.execute("""
        SELECT CAST(date_trunc('week', CAST(arrival_ts AS DATE)) AS DATE) AS week_start,
               count(DISTINCT user_id) AS a,
               count(DISTINCT CASE WHEN user_seg = 'M' THEN user_id END) AS m,
               count(DISTINCT CASE WHEN age_id = '18-34' THEN user_id END) AS y
        FROM site_views GROUP BY 1""").df()
    exact = {}
    for r in weekly.to_dict("records"):
        wk = r["week_start"].date()
        exact[(wk, "all")], exact[(wk, "male")], exact[(wk, "age_18_34")] = r["a"], r["m"], r["y"]
    got = sketch_reach.hll_merge(spark, sf001).toPandas()
    assert len(got) == len(exact)
    for r in got.to_dict("records"):
        assert close(r["users_est"], exact[(r["week_start"], r["audience"])]), r
    rng = sketch_reach.approx_reach_date_range(spark, sf001, "2026-03-05", "2026-03-11").toPandas()
    ex = con.execute("""
        SELECT count(DISTINCT user_id), count(DISTINCT CAST(arrival_ts AS DATE)) FROM site_views
        WHERE CAST(arrival_ts AS DATE) BETWEEN DATE '2026-03-05' AND DATE '2026-03-11'""").fetchone()
    row = rng.set_index("audience").loc["all"]
    assert close(row["users_est"], ex[0]) and row["days"] == ex[1]
    empty = sketch_reach.approx_reach_date_range(spark, sf001, "2030-01-01", "2030-01-02").toPandas()
    assert sorted(empty["audience"]) == ["age_18_34", "all", "male"]
    assert (empty["users_est"] == 0).all() and (empty["days"] == 0).all()


def test_hll_sketch_build_stores_partitioned_table(spark, sf001, scratch):
    out = sketch_reach.hll_sketch_build(spark, sf001, out_dir=scratch).toPandas()
    assert set(out["lg_k"]) == {12}
    stored = spark.read.parquet(f"{scratch}/daily_sketches")
    assert "day" in stored.columns and stored.count() == len(out)


def test_rolling_and_rollup_estimates(spark, sf001):
    exact = by_key(view_counts.rolling_7day_reach_exact(spark, sf001).toPandas(), ["day"])
    for r in sketch_reach.rolling_7day_reach(spark, sf001).toPandas().to_dict("records"):
        assert close(r["users_7d"], exact[(r["day"],)]["users_7d"])
    con = duck_for(sf001)
    want = con.execute("""
        SELECT CAST(arrival_ts AS DATE) AS day, asset_id, count(DISTINCT view_id) AS views,
               count(DISTINCT user_id) AS users
        FROM site_views GROUP BY CUBE (CAST(arrival_ts AS DATE), asset_id)""").df()
    want_map = {}
    for r in want.to_dict("records"):
        d = None if pd.isna(r["day"]) else r["day"].date()
        a = None if pd.isna(r["asset_id"]) else int(r["asset_id"])
        want_map[(d, a)] = r
    got = sketch_reach.reach_rollup_asset_day(spark, sf001).toPandas()
    assert len(got) == len(want_map)
    for r in got.to_dict("records"):
        a = None if pd.isna(r["asset_id"]) else int(r["asset_id"])
        w = want_map[(r["day"], a)]
        assert r["views"] == w["views"] and close(r["users_est"], w["users"]), r


def test_precision_sweep_bounds(spark, sf001):
    got = sketch_reach.hll_precision_accuracy(spark, sf001).toPandas()
    assert list(got["lg_k"]) == list(range(4, 22))
    for r in got.to_dict("records"):
        bound = 3 * 1.04 / (2 ** r["lg_k"]) ** 0.5 + 0.005
        assert abs(r["rel_error"]) <= bound or abs(r["estimate"] - r["exact"]) <= 2, r


def test_segment_matrix_and_combos(spark, any_dir):
    sf001 = any_dir
    exact = by_key(segment_overlap.segment_overlap_matrix(spark, sf001).toPandas(), ["segment_a", "segment_b"])
    approx = segment_overlap.segment_overlap_matrix_approx(spark, sf001).toPandas()
    assert len(approx) == len(exact) == 21
    for r in approx.to_dict("records"):
        e = exact[(r["segment_a"], r["segment_b"])]
        union = e["users_a"] + e["users_b"] - e["both"]
        assert close(r["users_a"], e["users_a"]) and close(r["users_b"], e["users_b"])
        assert abs(r["both"] - e["both"]) <= 0.05 * union
        assert 0 <= r["both"] <= min(r["users_a"], r["users_b"])
    combos = segment_overlap.multi_segment_overlap_approx(spark, sf001).toPandas()
    assert list(combos["combo"]) == ["male", "age_18_34", "age_35_49", "male&age_18_34", "male&age_35_49",
                                     "age_18_34&age_35_49", "male&age_18_34&age_35_49"]
    singles = combos[combos["size"] == 1].set_index("combo")["users_est"]
    for r in combos.to_dict("records"):
        assert 0 <= r["users_est"] <= min(singles[n] for n in r["combo"].split("&"))


def test_merge_laws_at_real_cardinality(spark):
    # Made-up ids: 200,000 users split into overlapping parts.
    ids = spark.range(0, 200_000).select(F.col("id").alias("user_id"), (F.col("id") % 3).alias("part"))
    parts = ids.groupBy("part").agg(F.hll_sketch_agg("user_id", 12).alias("sketch"))
    whole = ids.agg(hll.estimate(F.hll_sketch_agg("user_id", 12))).first()[0]
    merged = parts.agg(hll.estimate(F.hll_union_agg("sketch"))).first()[0]
    doubled = parts.unionByName(parts).agg(hll.estimate(F.hll_union_agg("sketch"))).first()[0]
    reversed_order = parts.orderBy(F.desc("part")).agg(hll.estimate(F.hll_union_agg("sketch"))).first()[0]
    assert merged == doubled == reversed_order
    assert abs(merged - 200_000) <= 0.05 * 200_000 and abs(whole - 200_000) <= 0.05 * 200_000
    empty = spark.range(0).select(F.col("id").alias("user_id")).agg(F.hll_sketch_agg("user_id", 12).alias("sketch"))
    with_empty = parts.select("sketch").unionByName(empty).agg(hll.estimate(F.hll_union_agg("sketch"))).first()[0]
    assert with_empty == merged
    assert empty.select(hll.estimate("sketch")).first()[0] == 0


def test_inclusion_exclusion_bounded_by_union(spark):
    # Made-up sets: A = [0, 60000), B = [40000, 100000): overlap 20,000, union 100,000.
    ids = spark.range(0, 100_000).select(F.col("id").alias("user_id"))
    row = ids.agg(F.hll_sketch_agg(F.when(F.col("user_id") < 60_000, F.col("user_id")), 12).alias("a"),
                  F.hll_sketch_agg(F.when(F.col("user_id") >= 40_000, F.col("user_id")), 12).alias("b"))
    both = row.select(hll.overlap(F.col("a"), F.col("b"))).first()[0]
    assert abs(both - 20_000) <= 5_000
    disjoint = spark.range(0, 100_000).agg(
        F.hll_sketch_agg(F.when(F.col("id") % 2 == 0, F.col("id")), 12).alias("a"),
        F.hll_sketch_agg(F.when(F.col("id") % 2 == 1, F.col("id")), 12).alias("b"))
    assert 0 <= disjoint.select(hll.overlap(F.col("a"), F.col("b"))).first()[0] <= 5_000


def test_estimate_error_monitor(spark, any_dir):
    got = sketch_reach.reach_estimate_error(spark, any_dir).toPandas()
    exact = by_key(view_counts.exact_distinct_running(spark, any_dir).toPandas(), ["day", "audience"])
    assert len(got) == len(exact)
    for r in got.to_dict("records"):
        assert r["exact_users"] == exact[(r["day"], r["audience"])]["users_overall"]
        assert close(r["estimated_users"], r["exact_users"])


def test_date_range_reuses_the_stored_sketches(spark, sf001, scratch):
    sketch_reach.hll_sketch_build(spark, sf001, out_dir=scratch)
    before = sorted(spark.read.parquet(f"{scratch}/daily_sketches").inputFiles())
    weekly = sketch_reach.hll_merge(spark, sf001, out_dir=scratch).toPandas()
    ranged = sketch_reach.approx_reach_date_range(spark, sf001, out_dir=scratch).toPandas()
    assert sorted(spark.read.parquet(f"{scratch}/daily_sketches").inputFiles()) == before
    assert len(weekly) > 0 and sorted(ranged["audience"]) == ["age_18_34", "all", "male"]
