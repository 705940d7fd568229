"""The hourly report table: exact rows against SQL, estimated rows against the exact ones."""

import pandas as pd

from reachkit.plans import report
from tests.conftest import duck_for
from tests.frames import assert_same_rows

EXACT_REPORT_SQL = """
WITH v AS (SELECT date_trunc('hour', arrival_ts) AS h, user_id, user_seg = 'M' AS m, age_id = '18-34' AS y FROM site_views),
cal AS (SELECT g AS h FROM (SELECT min(h) lo, max(h) hi FROM v), generate_series(lo, hi, INTERVAL 1 HOUR) t(g)),
segs AS (SELECT * FROM (VALUES ('all'), ('male'), ('age_18_34'), ('male&age_18_34')) s(segment)),
firsts AS (
  SELECT user_id, min(h) AS fa, min(CASE WHEN m THEN h END) AS fm, min(CASE WHEN y THEN h END) AS fy
  FROM v WHERE user_id IS NOT NULL GROUP BY user_id
),
per AS (
  SELECT h, count(*) FILTER (WHERE user_id IS NOT NULL) AS r_all, count(*) FILTER (WHERE m AND user_id IS NOT NULL) AS r_m,
         count(*) FILTER (WHERE y AND user_id IS NOT NULL) AS r_y, count(DISTINCT user_id) AS u_all,
         count(DISTINCT CASE WHEN m THEN user_id END) AS u_m, count(DISTINCT CASE WHEN y THEN user_id END) AS u_y
  FROM v GROUP BY h
)
SELECT c.h AS batch_hour, 'exact' AS method, s.segment,
       CASE s.segment WHEN 'all' THEN coalesce(p.r_all, 0) WHEN 'male' THEN coalesce(p.r_m, 0)
                      WHEN 'age_18_34' THEN coalesce(p.r_y, 0) END AS records,
       CASE s.segment WHEN 'all' THEN coalesce(p.u_all, 0) WHEN 'male' THEN coalesce(p.u_m, 0)
                      WHEN 'age_18_34' THEN coalesce(p.u_y, 0) END AS users_batch,
       CASE s.segment WHEN 'all' THEN (SELECT count(*) FROM firsts WHERE fa <= c.h)
                      WHEN 'male' THEN (SELECT count(*) FROM firsts WHERE fm <= c.h)
                      WHEN 'age_18_34' THEN (SELECT count(*) FROM firsts WHERE fy <= c.h)
                      ELSE (SELECT count(*) FROM firsts WHERE fm <= c.h AND fy <= c.h) END AS users_overall
FROM cal c CROSS JOIN segs s LEFT JOIN per p ON p.h = c.h
"""


def test_report_exact_rows_and_estimates(spark, sf001, scratch):
    got = report.batch_report(spark, sf001, out_dir=scratch).toPandas()
    exact = got[got["method"] == "exact"].reset_index(drop=True)
    want = duck_for(sf001).execute(EXACT_REPORT_SQL).df()
    assert_same_rows(exact, want)
    approx = got[got["method"] == "approx"].set_index(["batch_hour", "segment"])
    ex = exact.set_index(["batch_hour", "segment"])
    assert len(approx) == len(ex)
    for (hour, seg), r in approx.iterrows():
        e = ex.loc[(hour, seg)]
        assert (pd.isna(r["records"]) and pd.isna(e["records"])) or r["records"] == e["records"]
        if seg == "male&age_18_34":
            union = (ex.loc[(hour, "male"), "users_overall"] + ex.loc[(hour, "age_18_34"), "users_overall"]
                     - e["users_overall"])
            assert abs(r["users_overall"] - e["users_overall"]) <= 0.05 * union
            assert pd.isna(r["users_batch"])
        else:
            for col in ["users_batch", "users_overall"]:
                bound = 2 if e[col] < 100 else 0.05 * e[col]
                assert abs(r[col] - e[col]) <= bound, (hour, seg, col)
    stored = spark.read.parquet(f"{scratch}/report")
    assert stored.select("batch").distinct().count() == got["batch_hour"].nunique()
    # The folder key is the hour counted from the epoch, whatever the session time zone.
    assert stored.where("batch * 3600 != unix_seconds(batch_hour)").count() == 0
