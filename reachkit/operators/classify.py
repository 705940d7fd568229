"""Predicting a missing demographic from viewing habits with Spark ML.

Features per user come only from what they viewed and when: the share of their
distinct views in each catalog topic, the share in each six-hour block of the
day, the weekend share and the log of their view count. Aggregation happens
per (user, topic) and (user, block) first, so a heavy account contributes a
handful of rows rather than all its views. A logistic regression trained on
labelled users scores every user.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachkit.functions.timecols import utc_date

# Topics are read from the asset catalog to name the feature columns; more than this is refused.
MAX_TOPICS = 512
HOUR_BLOCKS = 4


def user_features(views: DataFrame, assets: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per identified viewer with numeric habit features (labels on views are not used)."""
    topics = [r[0] for r in assets.select("topic").where(F.col("topic").isNotNull()).distinct()
              .orderBy("topic").limit(MAX_TOPICS + 1).collect()]
    if len(topics) > MAX_TOPICS:
        raise ValueError(f"more than {MAX_TOPICS} topics")
    v = (views.where(F.col("user_id").isNotNull()).select("view_id", "user_id", "asset_id", "arrival_ts")
         .dropDuplicates(["view_id"]))
    tagged = v.join(assets.select("asset_id", "topic"), "asset_id", "left").select(
        "user_id", F.coalesce("topic", F.lit("_none")).alias("topic"),
        (F.pmod(F.unix_micros("arrival_ts") / F.lit(3_600_000_000), F.lit(24)).cast("int")
         / F.lit(24 // HOUR_BLOCKS)).cast("int").alias("block"),
        F.dayofweek(utc_date("arrival_ts")).isin(1, 7).alias("weekend"))
    per = tagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("weekend").alias("weekend_n"),
        *[F.count_if(F.col("topic") == F.lit(t)).alias(f"t_{i}") for i, t in enumerate(topics)],
        *[F.count_if(F.col("block") == F.lit(b)).alias(f"h_{b}") for b in range(HOUR_BLOCKS)])
    names = [f"t_{i}" for i in range(len(topics))] + [f"h_{b}" for b in range(HOUR_BLOCKS)] + ["weekend_n"]
    feats = per.select("user_id", "n", *[(F.col(c) / F.col("n")).alias(c) for c in names],
                       F.log1p("n").alias("log_n"))
    return feats, names + ["log_n"]


def fit_and_score(features: DataFrame, feature_cols: list[str], labelled: DataFrame, reg: float = 0.01) -> DataFrame:
    """Train on ``labelled`` (user_id, y DOUBLE) and return ``user_id, p`` for every featured user."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0, maxIter=100)
    train = features.join(labelled, "user_id")
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(features)
    return scored.select("user_id", vector_to_array("probability")[1].alias("p"))
