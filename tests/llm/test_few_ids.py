"""Rows matched through bitmaps against plain joins."""

from pyspark.sql import functions as F

from reachkit.llm import few_ids


def test_matches_and_the_rest(spark, monkeypatch):
    rows = spark.range(5000).select("id", F.lit("clash").alias("_bit2"))
    for bits in (few_ids.BITS, 1 << 15):
        monkeypatch.setattr(few_ids, "BITS", bits)
        ids = spark.range(0, 9000, 7)
        found = {r.id for r in few_ids.matching(rows, ids, "id").collect()}
        assert set(range(0, 5000, 7)) <= found and len(found) < 1200
        assert sorted(r.id for r in few_ids.without(rows, ids, "id").collect()) == [i for i in range(5000) if i % 7]
    assert few_ids.without(rows, ids.limit(0), "id").count() == 5000
