"""Mined negatives against a plain comparison of all vectors, and error bounds of the codes."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachkit.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>"


def plain(rows):
    whole = {i: (label, [math.floor(x * 256) for x in v]) for i, label, v in rows
             if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(n, i) for n, i, other in scores if other != label and -80 * p <= -100 * n <= -100 * p]
            out += [(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(near[:5])]
    return sorted(out)


def vectors(rng, n, dims, spread=1.0):
    centres = rng.normal(size=(6, dims))
    made = centres[rng.integers(0, 6, n)] * spread + rng.normal(size=(n, dims))
    made /= np.linalg.norm(made, axis=1)[:, None]
    return [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(made)]


@pytest.mark.parametrize(("dims", "spread"), [(64, 0.0), (64, 2.0), (5, 1.0), (130, 0.5)])
def test_equal_to_comparing_all(spark, dims, spread):
    rows = vectors(np.random.default_rng(dims), 400, dims, spread)
    rows[3], rows[20], rows[30] = (3, None, rows[3][2]), (20, 1, None), (30, 1, [math.nan, *rows[30][2][1:]])
    rows[41], rows[50] = (41, 2, [None, *rows[41][2][1:]]), (50, 2, [math.inf, *rows[50][2][1:]])
    rows += [(400 + k, k % 4, rows[10 * k][2]) for k in range(9) if rows[10 * k][2]]  # copies, so scores tie
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash")).repartition(3)
    got = sorted(map(tuple, hn.mine(docs, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows) and len(got) > 300


def test_several_blocks_of_anchors(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 15)
    rows = vectors(np.random.default_rng(1), 300, 16)
    assert sorted(map(tuple, hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect())) == plain(rows)


def test_nothing_to_compare(spark):
    rows = spark.createDataFrame([(0, 1, [0.5, 0.5]), (0, 1, [0.5, 0.5]), (1, 2, [0.5]), (2, 1, []), (None, 1, [1.0, 1.0])], SCHEMA)
    assert hn.mine(rows, F.lit(True)).count() == 0
    assert hn.mine(rows.limit(0), F.lit(True)).count() == 0


def test_true_scores_lie_within_their_intervals():
    rng = np.random.default_rng(4)
    values = np.floor(rng.normal(size=(300, 64)) * 32).astype(np.int64)
    ids = np.arange(300)
    made = hn.Vectors(ids, ids, values, *hn.coded(values.astype(float)))
    found, error = hn.estimated(made, made)
    assert (np.abs(found - values @ values.T) <= error).all()
    assert error.mean() < 0.3 * (made.size ** 2).mean()
    best = hn.Best(np.full((300, 1), -10 ** 9), np.full((300, 1), 10 ** 9), 5)
    same = made._replace(labels=ids * 0)
    for begin in range(0, 300, 50):
        scored = hn.compare(same, same.part(slice(begin, begin + 50)), best, True)
    assert scored < 0.6 * 300 * 50
