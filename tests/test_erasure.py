"""Erased users leave no trace in any store, and a stopped erasure changes none."""

import pytest
from pyspark.sql import functions as F

from reachkit.functions.audiences import standard_audiences
from reachkit.functions.timecols import utc_date
from reachkit.operators import sketches as hll
from reachkit.plans.erasure import ReachStores
from reachkit.sources.tables import read_table


def contents(stores):
    """All stores as comparable rows."""
    rows = lambda df: sorted(map(str, df.select(*sorted(df.columns)).collect()))
    estimates = stores.sketches().select("day", "audience", hll.estimate("sketch").alias("n"))
    return [rows(df) for df in (stores.views(), stores.profiles(), stores.filters().where("bits != 0"), estimates)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_as_if_never_there(spark, data_root, which, scratch, monkeypatch):
    views, profiles = (read_table(spark, f"{data_root}/{which}", t) for t in ("site_views", "user_profiles"))
    gone = F.col("user_id").cast("string").endswith("07")
    users = views.select("user_id").union(profiles.select("user_id")).where(gone)
    stores = ReachStores(spark, f"{scratch}/stores")
    stores.create(views, profiles)
    before = contents(stores)
    with monkeypatch.context() as patch:  # stops with the views written and the filters not
        patch.setattr(ReachStores, "_write_profiles", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stores.erase(users)
    assert contents(stores) == before
    version = stores.erase(users)
    report = {(r.day, r.audience): (r.removed_rows, r.users_est) for r in stores.report(version).collect()}

    left = lambda df: df.where(~gone | F.col("user_id").isNull())
    never = ReachStores(spark, f"{scratch}/never")
    never.create(left(views), left(profiles))
    assert contents(stores) == contents(never)
    counts = views.groupBy(utc_date("arrival_ts").alias("day")).agg(
        *[F.count_if(gone & p).alias(n) for n, p in standard_audiences().items()]).collect()
    assert {k: removed for k, (removed, _) in report.items()} == {(r.day, n): r[n] for r in counts for n in standard_audiences()}
    assert sum(removed for removed, _ in report.values()) > 0
    again = stores.erase(users)
    assert again == version and contents(stores) == contents(never)
    assert len(stores.outdated()) >= 4
