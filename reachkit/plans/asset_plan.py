"""Choosing assets that together reach the most users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions.audiences import matching_names, standard_audiences
from reachkit.session import new_run_dir
from reachkit.sources.tables import read_table

PLAN_SCHEMA = "audience string, step int, asset_id bigint, users bigint, added_users bigint, total_users bigint, share double"


def plan_assets(views: DataFrame, work_dir: str, plan_size: int = 10) -> DataFrame:
    """Greedy choice for each audience: each time the asset that adds the most users, ties to the smallest id.

    Users with the same set of assets are counted together once; every step then reads those stored sets without a
    shuffle of users and brings back one row for each audience.
    """
    spark = views.sparkSession
    pairs = views.select("user_id", "asset_id", F.explode(matching_names(standard_audiences(), "user_id")).alias("audience")).distinct()
    sets = pairs.groupBy("audience", "user_id").agg(F.array_sort(F.collect_list("asset_id")).alias("assets"))
    sets.groupBy("audience", "assets").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{work_dir}/asset_sets")
    sets = spark.read.schema("audience string, assets array<bigint>, n bigint").parquet(f"{work_dir}/asset_sets")
    everyone = {r.audience: r.n for r in sets.groupBy("audience").agg(F.sum("n").alias("n")).collect()}
    plan: list[tuple] = []
    for step in range(1, plan_size + 1):
        reached = F.lit(False)
        for audience in everyone:
            if chosen := [row[2] for row in plan if row[0] == audience]:
                reached |= (F.col("audience") == audience) & F.arrays_overlap("assets", F.array(*[F.lit(a).cast("bigint") for a in chosen]))
        counts = (sets.select("audience", F.explode("assets").alias("asset_id"), "n", F.when(~reached, F.col("n")).otherwise(0).alias("new"))
                  .groupBy("audience", "asset_id").agg(F.sum("n").alias("users"), F.sum("new").alias("added")))
        best = counts.where("added > 0").groupBy("audience").agg(F.max_by(F.struct("asset_id", "users", "added"), F.struct("added", -F.col("asset_id"))).alias("b"))
        found = best.select("audience", "b.*").collect()
        if not found:
            break
        for r in found:
            total = sum(row[4] for row in plan if row[0] == r.audience) + r.added
            plan.append((r.audience, step, r.asset_id, r.users, r.added, total, total / everyone[r.audience]))
    return spark.createDataFrame(plan, PLAN_SCHEMA)


def asset_reach_plan(spark: SparkSession, data_dir: str, plan_size: int = 10) -> DataFrame:
    """Per audience, the assets that together reach the most users, with the users that each one adds."""
    return plan_assets(read_table(spark, data_dir, "site_views"), new_run_dir(spark, "asset_reach_plan"), plan_size)
