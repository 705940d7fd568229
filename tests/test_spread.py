"""Large tables are sorted and hashed in as many tasks as the session has shuffle partitions, not as few as cores."""

import pytest

from reachkit.operators.counts import views_and_users
from reachkit.plans import activity, profiles, sessions
from reachkit.session import spread_by


def test_small_partitions_are_not_joined(spark):
    assert spread_by(spark.range(100), "id").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job,shuffles", [(activity.late_view_report, 1), (activity.reach_by_asset_daily, 1), (sessions.site_sessions, 1),
                                          (profiles.asof_segment_reach_daily, 3)])
def test_views_are_spread(spark, sf001, job, shuffles):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == shuffles


def test_repeats_and_missing_ids(spark):
    rows = spark.createDataFrame([("a", 1, 7), ("a", 1, 7), ("a", 2, 7), ("a", 7, None), ("b", 3, None)], "g string, view_id bigint, user_id bigint")
    assert sorted(views_and_users(rows, "g").collect()) == [("a", 3, 1), ("b", 1, 0)]
