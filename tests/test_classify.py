"""Classifiers: one scored row per viewer, the hold-out rule, and held-out ranking quality."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from reachkit.plans import classify


def held_out_auc(spark, data_dir, out, positive, score):
    views = spark.read.parquet(f"{data_dir}/site_views.parquet")
    active = views.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count_distinct("view_id").alias("nv"))
    ho = out.where("held_out").join(active, "user_id").where("nv >= 5").select(
        positive.cast("double").alias("y"), F.col(score).alias("p"))
    sizes = {r.y: r["count"] for r in ho.groupBy("y").count().collect()}
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y").evaluate(ho)
    return auc, sizes


@pytest.mark.parametrize("job,score", [(classify.gender_classifier, "p_male"),
                                       (classify.age_18_34_classifier, "p_18_34")])
def test_shape_and_rules(spark, sf001, job, score):
    out = job(spark, sf001)
    viewers = spark.read.parquet(f"{sf001}/site_views.parquet").where("user_id IS NOT NULL").select(
        "user_id").distinct().count()
    assert out.count() == out.select("user_id").distinct().count() == viewers
    assert out.where(F.col(score).isNull() | (F.col(score) < 0) | (F.col(score) > 1)).count() == 0
    bad = out.where(F.col("held_out") != (F.col("label").isNotNull() & (F.pmod("user_id", F.lit(5)) == 0)))
    assert bad.count() == 0


def test_held_out_quality_at_larger_scale(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    g = classify.gender_classifier(spark, data_dir)
    auc, sizes = held_out_auc(spark, data_dir, g, F.col("label") == "M", "p_male")
    if min(sizes.values()) >= 200:
        assert auc >= 0.60
    a = classify.age_18_34_classifier(spark, data_dir)
    auc, sizes = held_out_auc(spark, data_dir, a, F.col("label"), "p_18_34")
    if min(sizes.values()) >= 200:
        assert auc >= 0.55
