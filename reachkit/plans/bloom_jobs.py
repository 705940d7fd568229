"""Bloom filter jobs: segment filters from the user table, storage, reload, merge, tagging and audits.

Members of a segment are the distinct user ids with any user-table row whose
named attribute equals the segment's value exactly. Filters are keyed by the
id's decimal text and use the catalog's hash count and width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions.audiences import AGE_18_34, MALE, defined_audiences, matching_names, segment_defs_rows
from reachkit.functions.bloomhash import MD5, XXHASH64, theory_fpr
from reachkit.operators import bloom
from reachkit.operators.profiles import memberships
from reachkit.session import new_run_dir
from reachkit.sources.tables import read_table
from reachkit.streaming.state import path_exists

TAG_COLUMNS = {MALE: "may_male", AGE_18_34: "may_age_18_34"}


def catalog_specs(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    defs = read_table(spark, data_dir, "segment_defs")
    if names is not None:
        defs = defs.where(F.col("segment_name").isin(names))
    return defs.select(F.col("segment_name").alias("segment"), F.col("bloom_hashes").alias("hashes"),
                       F.col("bloom_width").alias("width"), F.lit(XXHASH64).alias("hash"))


def segment_members(spark: SparkSession, data_dir: str, profiles: DataFrame | None = None) -> DataFrame:
    """Distinct (segment, user_id) of user-table rows matching each catalog segment."""
    preds = defined_audiences(segment_defs_rows(read_table(spark, data_dir, "segment_defs")))
    rows = read_table(spark, data_dir, "user_profiles") if profiles is None else profiles
    return memberships(rows, preds, name="segment")


def build_segment_filters(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                          profiles: DataFrame | None = None) -> DataFrame:
    return bloom.build(segment_members(spark, data_dir, profiles), catalog_specs(spark, data_dir, names))


def _member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_members(spark, data_dir).groupBy("segment").agg(F.count(F.lit(1)).alias("members"))


def bloom_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One filter per catalog segment: parameters, member count and bits set (empty segments included)."""
    filters = build_segment_filters(spark, data_dir)
    out = bloom.set_bits(filters).join(_member_counts(spark, data_dir), "segment", "left")
    return out.select(F.col("segment").alias("segment_name"), "hashes", "width",
                      F.coalesce("members", F.lit(0)).cast("bigint").alias("members"), "set_bits")


def _saved_filters(spark: SparkSession, data_dir: str, out_dir: str | None, job: str) -> str:
    path = f"{out_dir or new_run_dir(spark, job)}/bloom_filters"
    bloom.save(build_segment_filters(spark, data_dir), path)
    return path


def bloom_save(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every catalog segment's filter with its parameters; return what was stored."""
    path = _saved_filters(spark, data_dir, out_dir, "bloom_save")
    stored = bloom.set_bits(bloom.load(spark, path))
    return stored.select(F.col("segment").alias("segment_name"), "hashes", "width", "set_bits")


def bloom_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               segments: list[str] | None = None) -> DataFrame:
    """Reload the filters stored under ``out_dir`` by name and confirm each still reports every member.

    Stored filters are left as they are. Only where there are none are they built and stored first.
    """
    path = f"{out_dir}/bloom_filters"
    if out_dir is None or not path_exists(spark, path):
        path = _saved_filters(spark, data_dir, out_dir, "bloom_load")
    if segments is None:
        segments = [d["segment_name"] for d in segment_defs_rows(read_table(spark, data_dir, "segment_defs"))]
    words = bloom.load(spark, path, segments)
    members = segment_members(spark, data_dir)
    probed = bloom.probe(members, words, ids_are_distinct=True).groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("reported").alias("members_reported"))
    out = bloom.set_bits(words).join(probed, "segment", "left")
    return out.select(F.col("segment").alias("segment_name"), "hashes", "width", "set_bits",
                      F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                      F.coalesce("members_reported", F.lit(0)).cast("bigint").alias("members_reported"))


def bloom_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filters built per export and merged, compared bit for bit with one filter built from all rows.

    The per-export filters are built in one job, keyed by (segment, export); the
    merge is a ``bit_or`` over exports of each word.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    specs = catalog_specs(spark, data_dir)
    preds = defined_audiences(segment_defs_rows(read_table(spark, data_dir, "segment_defs")))
    per_export_members = (profiles.where(F.col("user_id").isNotNull())
                          .select("export_file", "user_id", F.explode(matching_names(preds)).alias("base")).distinct())
    exports = profiles.select("export_file").distinct()
    # Keyed specs: one per (segment, export); the merged filter drops the export key again.
    keyed_members = per_export_members.select(
        F.concat_ws("\u0001", "base", "export_file").alias("segment"), "user_id")
    keyed_specs = (per_export_members.select("base", "export_file").distinct()
                   .join(specs.withColumnRenamed("segment", "base"), "base")
                   .select(F.concat_ws("\u0001", "base", "export_file").alias("segment"), "hashes", "width", "hash"))
    per_export = bloom.build(keyed_members, keyed_specs)
    unkeyed = per_export.withColumn("segment", F.split("segment", "\u0001").getItem(0))
    # Segments with no member in any export still get their (empty) filter through the direct build's word 0.
    direct = bloom.build(segment_members(spark, data_dir), specs)
    zero = direct.where(F.col("word_idx") == 0).withColumn("bits", F.lit(0).cast("bigint"))
    merged = bloom.merge(unkeyed, zero)
    cmp = merged.select("segment", "word_idx", F.col("bits").alias("m")).join(
        direct.select("segment", "word_idx", F.col("bits").alias("d")), ["segment", "word_idx"], "full")
    same = cmp.groupBy("segment").agg(
        F.sum(F.bit_count(F.coalesce("m", F.lit(0)))).cast("bigint").alias("set_bits_merged"),
        F.sum(F.bit_count(F.coalesce("d", F.lit(0)))).cast("bigint").alias("set_bits_direct"),
        F.bool_and(F.coalesce("m", F.lit(0)) == F.coalesce("d", F.lit(0))).alias("identical"))
    n_exports = exports.agg(F.count(F.lit(1)).alias("exports")).first()[0]
    return same.select(
        F.col("segment").alias("segment_name"), F.lit(n_exports).cast("bigint").alias("exports"),
        "set_bits_merged", "set_bits_direct", "identical")


def _view_filters(spark: SparkSession, data_dir: str, names: list[str]) -> tuple[DataFrame, list[bloom.FilterSpec]]:
    words = build_segment_filters(spark, data_dir, names)
    path = f"{new_run_dir(spark, 'view_filters')}/bloom_filters"
    bloom.save(words, path)
    stored = bloom.load(spark, path, names)
    return stored, bloom.read_specs(stored)


def bloom_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site view with Bloom flags for the male and 18-34 segments, judged from the user id alone."""
    words, specs = _view_filters(spark, data_dir, [MALE, AGE_18_34])
    views = read_table(spark, data_dir, "site_views").select("view_id", "user_id")
    tagged = bloom.tag(views, "user_id", words, specs, TAG_COLUMNS)
    return tagged.select("view_id", "user_id", "may_male", "may_age_18_34")


def bloom_semi_join(spark: SparkSession, data_dir: str, segment: str = MALE) -> DataFrame:
    """Site views whose user the segment's filter reports: no false negatives, some false positives."""
    words, specs = _view_filters(spark, data_dir, [segment])
    views = read_table(spark, data_dir, "site_views")
    tagged = bloom.tag(views, "user_id", words, specs, {segment: "_keep"})
    return tagged.where("_keep").drop("_keep")


def _error_counts(probed: DataFrame, members: DataFrame) -> DataFrame:
    flagged = probed.join(members.withColumn("is_member", F.lit(True)), ["segment", "user_id"], "left")
    m = F.coalesce("is_member", F.lit(False))
    return flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("probed"), F.count_if(m).alias("members_seen"),
        F.count_if("reported").alias("hits"), F.count_if(m & ~F.col("reported")).alias("false_negatives"),
        F.count_if(~m & F.col("reported")).alias("false_positives"))


def bloom_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe the distinct viewer ids against every segment filter; count hits and errors per segment."""
    filters = build_segment_filters(spark, data_dir)
    names = [d["segment_name"] for d in segment_defs_rows(read_table(spark, data_dir, "segment_defs"))]
    viewers = read_table(spark, data_dir, "site_views").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    # Every viewer is probed once per filter: a fixed fan-out by the catalog size.
    ids = viewers.select("user_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("segment"))
    probed = bloom.probe(ids, filters, ids_are_distinct=True)
    counts = _error_counts(probed, segment_members(spark, data_dir))
    segs = spark.createDataFrame([(n,) for n in names], "segment string")
    out = segs.join(counts, "segment", "left").na.fill(0, ["probed", "members_seen", "hits", "false_negatives",
                                                         "false_positives"])
    non_members = F.col("probed") - F.col("members_seen")
    return out.select(F.col("segment").alias("segment_name"), "probed", "members_seen", "hits", "false_negatives",
                      "false_positives",
                      F.when(non_members > 0, F.col("false_positives") / non_members).alias("fp_rate"))


def segment_bloom_filters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch filter job: build male and 18-34 filters (5 hashes, 7,298,441 bits) from the user table,
    save them, reload them, and probe every profiled id against the reloaded filters.

    Each profiled user becomes one row with its two membership flags (one grouping
    of the user table); the reloaded filters, bounded by their width, are probed
    with broadcast lookups on those rows, and one aggregate gives every count.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    preds = {MALE: F.col("user_seg") == F.lit("M"), AGE_18_34: F.col("age_id") == F.lit("18-34")}
    members = memberships(profiles, preds, name="segment")
    specs = spark.createDataFrame([(MALE, 5, 7_298_441, XXHASH64), (AGE_18_34, 5, 7_298_441, XXHASH64)],
                                  "segment string, hashes int, width bigint, hash string")
    path = f"{out_dir or new_run_dir(spark, 'segment_bloom_filters')}/bloom_filters"
    bloom.save(bloom.build(members, specs), path)
    reloaded = bloom.load(spark, path, [MALE, AGE_18_34])
    users = profiles.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.bool_or(F.coalesce(p, F.lit(False))).alias(f"m_{n}") for n, p in preds.items()])
    tagged = bloom.tag(users, "user_id", reloaded, bloom.read_specs(reloaded), {n: f"h_{n}" for n in preds})
    counts = tagged.agg(
        F.count(F.lit(1)).alias("probed"),
        *[F.count_if(F.col(f"m_{n}")).alias(f"members_{n}") for n in preds],
        *[F.count_if(F.col(f"h_{n}")).alias(f"hits_{n}") for n in preds],
        *[F.count_if(F.col(f"m_{n}") & ~F.col(f"h_{n}")).alias(f"fn_{n}") for n in preds])
    rows = F.array(*[F.struct(F.lit(n).alias("segment"), F.col(f"members_{n}").alias("members"),
                              F.col("probed").alias("probed"), F.col(f"hits_{n}").alias("hits"),
                              F.col(f"fn_{n}").alias("false_negatives")) for n in preds])
    total = profiles.count()
    return counts.select(F.inline(rows)).select(
        "segment", F.lit(total).cast("bigint").alias("total_rows"), "members", "probed", "hits",
        "false_negatives", (F.col("hits") - F.col("members")).alias("false_positives"))


# The grid of filter sizes the sweep measures.
SWEEP_HASHES = list(range(1, 9))
SWEEP_WIDTHS = [1_024, 16_384, 262_144, 4_194_304, 7_298_441]


def bloom_fpr_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive rates of male-member filters over a grid of hash counts and widths, against theory."""
    profiles = read_table(spark, data_dir, "user_profiles")
    members = memberships(profiles, {"m": F.col("user_seg") == F.lit("M")}, name="base").select("user_id")
    grid = [(f"k{k}_w{w}", k, w, XXHASH64) for k in SWEEP_HASHES for w in SWEEP_WIDTHS]
    specs = spark.createDataFrame(grid, "segment string, hashes int, width bigint, hash string")
    names = F.array(*[F.lit(g[0]) for g in grid])
    filters = bloom.build(members.select("user_id", F.explode(names).alias("segment")), specs)
    viewers = read_table(spark, data_dir, "site_views").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    outsiders = viewers.join(members, "user_id", "left_anti")
    probed = bloom.probe(outsiders.select("user_id", F.explode(names).alias("segment")), filters, ids_are_distinct=True)
    fp = probed.groupBy("segment").agg(F.count(F.lit(1)).alias("non_members"), F.count_if("reported").alias("fp"))
    n_members = members.count()
    out = specs.join(fp, "segment", "left").withColumn("members", F.lit(n_members).cast("bigint"))
    return out.select(
        "hashes", "width", "members",
        F.coalesce("non_members", F.lit(0)).cast("bigint").alias("non_members"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("false_positives"),
        theory_fpr(F.col("hashes"), F.col("width"), F.col("members")).alias("theory"))


CUSTOMER_BLOOM_PROBE_SQL = """
WITH pos AS (
  SELECT DISTINCT CAST(('0x' || substr(md5(CAST(j AS VARCHAR) || ':' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT) % 2048 AS p
  FROM customer, range(3) t(j) WHERE c_mktsegment = 'BUILDING'
),
cp AS (
  SELECT c_custkey,
         CAST(('0x' || substr(md5(CAST(j AS VARCHAR) || ':' || CAST(c_custkey AS VARCHAR)), 1, 15)) AS BIGINT) % 2048 AS p
  FROM customer, range(3) t(j)
),
h AS (SELECT cp.c_custkey, bool_and(pos.p IS NOT NULL) AS hit FROM cp LEFT JOIN pos ON pos.p = cp.p GROUP BY 1)
SELECT c.c_custkey, coalesce(c.c_mktsegment = 'BUILDING', false) AS is_member, h.hit
FROM customer c JOIN h ON h.c_custkey = c.c_custkey
"""


def customer_bloom_probe(spark: SparkSession, data_dir: str, market_segment: str = "BUILDING",
                         hashes: int = 3, width: int = 2_048) -> DataFrame:
    """A filter of one market segment's customers with the MD5 position rule, probed with every customer."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    is_member = F.coalesce(F.col("c_mktsegment") == F.lit(market_segment), F.lit(False))
    members = customers.where(is_member).select(F.lit("c").alias("segment"), F.col("c_custkey").alias("user_id"))
    specs = spark.createDataFrame([("c", hashes, width, MD5)], "segment string, hashes int, width bigint, hash string")
    words = bloom.build(members, specs)
    tagged = bloom.tag(customers, "c_custkey", words, [bloom.FilterSpec("c", hashes, width, MD5)], {"c": "hit"})
    return tagged.select("c_custkey", is_member.alias("is_member"), "hit")
