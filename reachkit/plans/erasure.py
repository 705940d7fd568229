"""Forgetting users: views, user table, daily sketches and segment filters change together or not at all.

Sketches and filters can't drop a user, so those that counted one are built again from the rows left. New parts are
written beside the old ones; a list of the parts in force, published last as a single file, switches all stores at
once. A stopped run leaves the old list in force, and the next run writes its parts over the unfinished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions.audiences import standard_audiences
from reachkit.functions.timecols import utc_date
from reachkit.operators import bloom
from reachkit.operators import sketches as hll
from reachkit.plans.filter_updates import SEGMENTS, filter_specs, members_of
from reachkit.streaming.state import completed_keys, read_or_empty

PARTS_SCHEMA = "store string, day date, version int"
REMOVED_SCHEMA = "day date, audience string, removed_rows bigint, version int"


class ReachStores:
    """The stores under ``path`` that hold or count users."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def version(self) -> int:
        """The version in force; 0 before the stores are created."""
        return max(completed_keys(self.spark, f"{self.path}/published", "published"), default=0)

    def parts(self) -> DataFrame:
        """Which version of each day's views, of the user table and of the filters is in force."""
        return self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.path}/published/published={self.version()}")

    def _days(self, store: str) -> DataFrame:
        """The rows of a store that is kept by day. A day without rows left has none."""
        parts = self.parts().where("store = 'views'").select("day", "version")  # a row for each day
        rows = self.spark.read.parquet(f"{self.path}/{store}")
        return rows.join(F.broadcast(parts), ["day", "version"], "left_semi").drop("version")

    def views(self) -> DataFrame:
        return self._days("views")

    def sketches(self) -> DataFrame:
        return self._days("sketches")

    def _table(self, store: str) -> str:
        return f"{self.path}/{store}/{self.parts().where(F.col('store') == store).first().version}"

    def profiles(self) -> DataFrame:
        return self.spark.read.parquet(self._table("profiles"))

    def filters(self) -> DataFrame:
        return bloom.load(self.spark, self._table("filters"), list(SEGMENTS))

    def _write_days(self, views: DataFrame, version: int) -> None:
        folder = f"{self.path}/views/version={version}"
        views.write.mode("overwrite").partitionBy("day").parquet(folder)
        written = self.spark.read.schema(views.schema).parquet(folder)
        sketches = hll.sketch_by(written, ["day"], standard_audiences())
        sketches.write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/sketches/version={version}")

    def _write_profiles(self, profiles: DataFrame, version: int) -> None:
        profiles.write.mode("overwrite").parquet(f"{self.path}/profiles/{version}")
        written = self.spark.read.parquet(f"{self.path}/profiles/{version}")
        bloom.save(bloom.build(members_of(written), filter_specs(self.spark)), f"{self.path}/filters/{version}")

    def _publish(self, parts: DataFrame, version: int) -> None:
        parts.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/published/published={version}")

    def create(self, views: DataFrame, profiles: DataFrame) -> None:
        """Fills empty stores from the landed views and the user table."""
        views = views.withColumn("day", utc_date("arrival_ts"))
        self._write_days(views, 1)
        self._write_profiles(profiles, 1)
        tables = self.spark.createDataFrame([("profiles", None, 1), ("filters", None, 1)], PARTS_SCHEMA)
        self._publish(views.select(F.lit("views").alias("store"), "day", F.lit(1).alias("version")).distinct().union(tables), 1)

    def erase(self, users: DataFrame) -> int:
        """Forgets the users in ``user_id``; returns the version in force afterwards.

        Only days with a view of theirs are written anew, and the user table and filters only if it lists one.
        Erasing again changes nothing. The replaced files stay on disk: ``outdated`` names their folders, to be
        deleted once nobody reads them.
        """
        users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        old, version = self.parts(), self.version() + 1
        hits = self.views().join(users, "user_id", "left_semi").groupBy("day").agg(
            *[F.count_if(p).alias(name) for name, p in standard_audiences().items()])
        counts = F.array(*[F.struct(F.lit(n).alias("audience"), F.col(n).alias("removed_rows")) for n in standard_audiences()])
        removed = f"{self.path}/removed/version={version}"
        hits.select("day", F.inline(counts)).coalesce(1).write.mode("overwrite").parquet(removed)
        days = [r.day for r in self.spark.read.parquet(removed).select("day").distinct().collect()]
        listed = not self.profiles().join(users, "user_id", "left_semi").isEmpty()
        if not days and not listed:
            return version - 1
        if days:
            self._write_days(self.views().where(F.col("day").isin(days)).join(users, "user_id", "left_anti"), version)
        if listed:
            self._write_profiles(self.profiles().join(users, "user_id", "left_anti"), version)
        changed = F.coalesce(F.col("day").isin(days), F.lit(False)) | (F.col("day").isNull() & F.lit(listed))
        self._publish(old.select("store", "day", F.when(changed, version).otherwise(F.col("version")).alias("version")), version)
        return version

    def outdated(self) -> list[str]:
        """Folders of parts that are no longer in force."""
        used = {(r.store, r.day, r.version) for r in self.parts().collect()}
        found = []
        for version in completed_keys(self.spark, f"{self.path}/published", "published"):
            for r in self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.path}/published/published={version}").collect():
                if (r.store, r.day, r.version) not in used:
                    found += ([f"{self.path}/{s}/version={r.version}/day={r.day}" for s in ("views", "sketches")] if r.day
                              else [f"{self.path}/{r.store}/{r.version}"])
        return sorted(set(found))

    def report(self, version: int) -> DataFrame:
        """For each day and audience: rows that the given version removed, and the users left by its sketch."""
        names = F.explode(F.array(*map(F.lit, standard_audiences()))).alias("audience")
        removed = read_or_empty(self.spark, f"{self.path}/removed", REMOVED_SCHEMA).where(F.col("version") == version).drop("version")
        return (self.parts().where("store = 'views'").select("day", names).join(removed, ["day", "audience"], "left")
                .join(self.sketches().select("day", "audience", "sketch"), ["day", "audience"], "left")
                .select("day", "audience", F.coalesce("removed_rows", F.lit(0)).cast("bigint").alias("removed_rows"),
                        hll.estimate("sketch").alias("users_est")))
