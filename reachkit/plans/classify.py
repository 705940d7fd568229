"""Demographic classifiers: score every viewer's probability of being male, or aged 18-34, from viewing habits.

Labels come from the current user profile (the row the upsert keeps). Users
with ``user_id mod 5 = 0`` are held out of training so the score can be checked
on them. Users without a usable label get a score too, which lets them join
segment counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.operators import classify
from reachkit.operators.profiles import current_profiles
from reachkit.session import new_run_dir
from reachkit.sources.tables import read_table

# Age bands that count as "not 18-34" when labelling.
OTHER_AGE_BANDS = ["12-17", "35-49", "50-64", "65+"]


def _score(spark: SparkSession, data_dir: str, label: F.Column, positive: F.Column, job: str) -> DataFrame:
    views = read_table(spark, data_dir, "site_views")
    assets = read_table(spark, data_dir, "assets")
    feats, cols = classify.user_features(views, assets)
    # The features are fitted (scaler, regression) and scored in several passes: store them once.
    path = f"{new_run_dir(spark, job)}/user_features"
    feats.write.mode("overwrite").parquet(path)
    feats = spark.read.parquet(path)
    labels = current_profiles(read_table(spark, data_dir, "user_profiles")).select(
        "user_id", label.alias("label"), positive.alias("positive"))
    users = feats.select("user_id").join(labels, "user_id", "left")
    users = users.withColumn("held_out", F.col("label").isNotNull() & (F.pmod(F.col("user_id"), F.lit(5)) == 0))
    train = users.where(F.col("label").isNotNull() & ~F.col("held_out")).select(
        "user_id", F.col("positive").cast("double").alias("y"))
    scores = classify.fit_and_score(feats, cols, train)
    return users.join(scores, "user_id", "left")


def gender_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: current gender label ('M'/'F' or NULL), whether held out, and the probability of 'M'."""
    seg = F.col("user_seg")
    label = F.when(seg.isin("M", "F"), seg)
    out = _score(spark, data_dir, label, seg == F.lit("M"), "gender_classifier")
    return out.select("user_id", F.col("label").cast("string"), "held_out", F.col("p").alias("p_male"))


def age_18_34_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: whether the current age band is 18-34 (NULL when unusable), held out, and its probability."""
    age = F.col("age_id")
    label = F.when(age == F.lit("18-34"), F.lit(True)).when(age.isin(OTHER_AGE_BANDS), F.lit(False))
    out = _score(spark, data_dir, label, age == F.lit("18-34"), "age_18_34_classifier")
    return out.select("user_id", F.col("label").cast("boolean"), "held_out", F.col("p").alias("p_18_34"))
