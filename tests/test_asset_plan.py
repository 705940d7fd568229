"""The greedy plan against a plain greedy run over Python sets."""

import pytest

from reachkit.plans.asset_plan import asset_reach_plan
from reachkit.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_equal_to_a_plain_run(spark, data_root, which):
    reach = {"all": {}, "male": {}, "age_18_34": {}}
    for r in read_table(spark, f"{data_root}/{which}", "site_views").where("user_id is not null").collect():
        for audience, inside in (("all", True), ("male", r.user_seg == "M"), ("age_18_34", r.age_id == "18-34")):
            if inside:
                reach[audience].setdefault(r.asset_id, set()).add(r.user_id)
    want = []
    for audience, assets in reach.items():
        everyone, seen = set().union(*assets.values()), set()
        for step in range(1, 11):
            best = min(assets, key=lambda a: (-len(assets[a] - seen), a))
            added = len(assets[best] - seen)
            if not added:
                break
            seen |= assets[best]
            want.append((audience, step, best, len(assets[best]), added, len(seen), len(seen) / len(everyone)))
    assert sorted(map(tuple, asset_reach_plan(spark, f"{data_root}/{which}").collect())) == sorted(want)
