"""Overlap of the defined segments among site viewers, exactly and from sketches.

A viewer is in a segment when any of their views carries the segment's label.
Membership is reduced to one row of flags per user (map-side partial
aggregation), and all pair counts come from one global aggregate over those
rows, so no pair of users or segments is ever materialised by a join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions.audiences import defined_audiences, segment_defs_rows
from reachkit.operators.sketches import DEFAULT_LG_K, estimate, global_sketches, overlap
from reachkit.sources.tables import read_table

_MEMBERS_CTE = """
m AS (
  SELECT DISTINCT s.segment_name, v.user_id
  FROM site_views v JOIN segment_defs s
    ON (s.attribute = 'user_seg' AND v.user_seg = s.match_value)
    OR (s.attribute = 'age_id' AND v.age_id = s.match_value)
  WHERE v.user_id IS NOT NULL
)"""

SEGMENT_OVERLAP_MATRIX_SQL = f"""
WITH {_MEMBERS_CTE},
sizes AS (SELECT s.segment_name, count(m.user_id) AS n FROM segment_defs s LEFT JOIN m USING (segment_name) GROUP BY 1),
pairs AS (SELECT a.segment_name AS sa, b.segment_name AS sb FROM segment_defs a JOIN segment_defs b ON a.segment_name < b.segment_name),
common AS (
  SELECT m1.segment_name AS sa, m2.segment_name AS sb, count(*) AS n
  FROM m m1 JOIN m m2 ON m1.user_id = m2.user_id AND m1.segment_name < m2.segment_name GROUP BY 1, 2
)
SELECT p.sa AS segment_a, p.sb AS segment_b,
       CAST(za.n AS BIGINT) AS users_a, CAST(zb.n AS BIGINT) AS users_b,
       CAST(coalesce(c.n, 0) AS BIGINT) AS "both",
       CASE WHEN za.n + zb.n - coalesce(c.n, 0) = 0 THEN NULL
            ELSE coalesce(c.n, 0) / (za.n + zb.n - coalesce(c.n, 0)) END AS jaccard
FROM pairs p
JOIN sizes za ON za.segment_name = p.sa
JOIN sizes zb ON zb.segment_name = p.sb
LEFT JOIN common c ON c.sa = p.sa AND c.sb = p.sb
"""


def _viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_views").select("user_id", "user_seg", "age_id").where(
        F.col("user_id").isNotNull())


def _jaccard(a: F.Column, b: F.Column, both: F.Column) -> F.Column:
    denom = a + b - both
    return F.when(denom != 0, both / denom)


def segment_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact size, common users and Jaccard index for every unordered pair of defined segments."""
    defs = segment_defs_rows(read_table(spark, data_dir, "segment_defs"))
    preds = defined_audiences(defs)
    names = list(preds)
    flags = _viewers(spark, data_dir).groupBy("user_id").agg(
        *[F.bool_or(F.coalesce(p, F.lit(False))).alias(f"f{i}") for i, p in enumerate(preds.values())])
    pairs = list(combinations(range(len(names)), 2))
    totals = flags.agg(
        *[F.count_if(F.col(f"f{i}")).alias(f"n{i}") for i in range(len(names))],
        *[F.count_if(F.col(f"f{i}") & F.col(f"f{j}")).alias(f"b{i}_{j}") for i, j in pairs])
    rows = F.array(*[F.struct(F.lit(names[i]).alias("segment_a"), F.lit(names[j]).alias("segment_b"),
                              F.col(f"n{i}").alias("users_a"), F.col(f"n{j}").alias("users_b"),
                              F.col(f"b{i}_{j}").alias("both")) for i, j in pairs])
    out = totals.select(F.inline(rows))
    return out.select("segment_a", "segment_b", "users_a", "users_b", "both",
                      _jaccard(F.col("users_a"), F.col("users_b"), F.col("both")).alias("jaccard"))


def _segment_sketches(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                      lg_k: int = DEFAULT_LG_K) -> tuple[DataFrame, list[str]]:
    """One global row holding one sketch per segment, from a single scan."""
    defs = segment_defs_rows(read_table(spark, data_dir, "segment_defs"))
    preds = defined_audiences(defs)
    if names is None:
        names = list(preds)
    missing = [n for n in names if n not in preds]
    if missing:
        raise ValueError(f"unknown segments: {missing}")
    values = {f"s{i}": F.when(preds[n], F.col("user_id")) for i, n in enumerate(names)}
    return global_sketches(_viewers(spark, data_dir), values, lg_k), names


def segment_overlap_matrix_approx(spark: SparkSession, data_dir: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated sizes, common users and Jaccard index for every pair, from one sketch per segment."""
    row, names = _segment_sketches(spark, data_dir, lg_k=lg_k)
    pairs = list(combinations(range(len(names)), 2))
    rows = F.array(*[F.struct(F.lit(names[i]).alias("segment_a"), F.lit(names[j]).alias("segment_b"),
                              estimate(F.col(f"s{i}")).alias("users_a"), estimate(F.col(f"s{j}")).alias("users_b"),
                              overlap(F.col(f"s{i}"), F.col(f"s{j}")).alias("both")) for i, j in pairs])
    out = row.select(F.inline(rows))
    return out.select("segment_a", "segment_b", "users_a", "users_b", "both",
                      _jaccard(F.col("users_a"), F.col("users_b"), F.col("both")).alias("jaccard"))


DEFAULT_COMBO_SEGMENTS = ("male", "age_18_34", "age_35_49")


def multi_segment_overlap_approx(spark: SparkSession, data_dir: str,
                                 segments: list[str] | tuple[str, ...] = DEFAULT_COMBO_SEGMENTS,
                                 lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated users shared by every non-empty combination of the given segments.

    Each intersection is the signed sum of union estimates (inclusion-exclusion), clamped to [0, smallest single
    estimate]. Every union is estimated once, in a row of its own. Combos are named in parameter order. The
    result has 2^n - 1 rows for n segments.
    """
    segments = list(segments)
    if not segments or len(set(segments)) != len(segments):
        raise ValueError("give distinct segment names, one at least")
    row, names = _segment_sketches(spark, data_dir, segments, lg_k)
    singles = row.select(F.inline(F.array(*[F.struct(F.lit(1 << i).alias("bit"), F.col(f"s{i}").alias("sketch"))
                                            for i in range(len(names))])))
    combos = spark.range(1, 1 << len(names)).withColumnRenamed("id", "combo_bits")
    bits = F.array(*[F.lit(1 << i) for i in range(len(names))])
    members = combos.select("combo_bits", F.explode(F.filter(bits, lambda b: F.col("combo_bits").bitwiseAND(b) != 0)).alias("bit"))
    unions = members.join(singles, "bit").groupBy("combo_bits").agg(
        estimate(F.hll_union_agg("sketch")).alias("users"), F.min(estimate("sketch")).alias("smallest"))
    # The non-empty subsets of a combo, built up bit by bit.
    subsets = F.aggregate(F.filter(bits, lambda b: F.col("combo_bits").bitwiseAND(b) != 0), F.array(F.lit(0)),
                          lambda done, b: F.concat(done, F.transform(done, lambda x: x + b)))
    parts = combos.select(F.col("combo_bits").alias("combo_of"), F.explode(subsets).alias("combo_bits")).where("combo_bits > 0")
    sign = F.when(F.bit_count("combo_bits") % 2 == 1, 1).otherwise(-1)
    sums = parts.join(unions, "combo_bits").groupBy("combo_of").agg(F.sum(F.col("users") * sign).alias("common"))
    found = sums.join(unions, sums["combo_of"] == unions["combo_bits"])
    named = F.filter(F.array(*[F.struct(F.lit(1 << i).alias("bit"), F.lit(n).alias("name")) for i, n in enumerate(names)]),
                     lambda s: F.col("combo_bits").bitwiseAND(s["bit"]) != 0)
    # Smaller combos first, then in parameter order.
    found = found.orderBy(F.size(named), F.transform(named, lambda s: s["bit"]))
    return found.select(F.array_join(F.transform(named, lambda s: s["name"]), "&").alias("combo"), F.size(named).alias("size"),
                        F.least(F.greatest("common", F.lit(0)), "smallest").cast("bigint").alias("users_est"))
