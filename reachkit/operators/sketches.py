"""HyperLogLog reach: per-batch sketches, merges, running unions and overlaps.

Sketches are Spark's built-in HLL (``hll_sketch_agg``), stored as BINARY with
their precision. Merging is a union, so state can be rebuilt from stored
per-batch sketches without rereading events. Every estimate is BIGINT and an
empty or missing sketch estimates 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LG_K = 12
# Fan-in of the first level of a global sketch aggregation (see ``global_sketches``).
TREE_FAN_IN = 1024


def estimate(sketch: Column | str) -> Column:
    sk = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.coalesce(F.hll_sketch_estimate(sk), F.lit(0)).cast("bigint")


def sketch_by(df: DataFrame, by: list[Column | str], audiences: Mapping[str, Column], id_col: str = "user_id",
              lg_k: int = DEFAULT_LG_K, audience_col: str = "audience") -> DataFrame:
    """One sketch per group and audience, built in a single pass with conditional aggregates.

    Output: ``by..., audience, sketch, lg_k``. An audience with no qualifying row
    in a group gets an empty sketch (estimate 0), never NULL.
    """
    names = list(audiences)
    aggs = [F.hll_sketch_agg(F.when(pred, F.col(id_col).cast("bigint")), lg_k).alias(f"_sk{i}")
            for i, pred in enumerate(audiences.values())]
    wide = df.groupBy(*by).agg(*aggs)
    keys = wide.columns[: len(by)]
    long_rows = F.array(*[F.struct(F.lit(n).alias(audience_col), F.col(f"_sk{i}").alias("sketch"))
                          for i, n in enumerate(names)])
    return wide.select(*keys, F.inline(long_rows)).withColumn("lg_k", F.lit(lg_k))


def global_sketches(df: DataFrame, values: Mapping[str, Column], lg_k: int = DEFAULT_LG_K,
                    lg_ks: Mapping[str, int] | None = None) -> DataFrame:
    """One row holding one sketch per named value column, over the whole input.

    A plain global aggregate would send every map task's partial sketch to a
    single reducer. Here the partials are first merged in ``TREE_FAN_IN`` groups
    keyed by the map partition (each task feeds exactly one group), and only the
    group results meet in the final union. ``lg_ks`` sets a precision per name.
    """
    precision = dict(lg_ks or {})
    first = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(TREE_FAN_IN)).alias("_tree")).agg(
        *[F.hll_sketch_agg(v, precision.get(n, lg_k)).alias(n) for n, v in values.items()])
    return first.agg(*[F.hll_union_agg(n).alias(n) for n in values])


def merge(sketches: DataFrame, by: list[str], sketch_col: str = "sketch") -> DataFrame:
    """Union sketches within each group (order-free; an empty sketch is the identity)."""
    return sketches.groupBy(*by).agg(F.hll_union_agg(sketch_col).alias(sketch_col))


def running(sketches: DataFrame, partition_by: list[str], order_by: str, sketch_col: str = "sketch",
            out_col: str = "overall_sketch") -> DataFrame:
    """Running union from the first batch through the current one, per partition key.

    Apply this to per-batch sketches (one row per batch), never to events; the
    frame grows incrementally, so each partition is one linear pass.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.withColumn(out_col, F.hll_union_agg(sketch_col).over(w))


def union_all(cols: list[Column]) -> Column:
    """Union of several sketch columns (NULLs, e.g. from a missing batch, are skipped)."""
    out = cols[0]
    for c in cols[1:]:
        out = F.when(out.isNull(), c).when(c.isNull(), out).otherwise(F.hll_union(out, c))
    return out


def overlap(a: Column, b: Column) -> Column:
    """Users in both sketches by inclusion-exclusion, clamped to [0, min(est a, est b)]."""
    ea, eb = estimate(a), estimate(b)
    raw = ea + eb - estimate(union_all([a, b]))
    return F.least(F.greatest(raw, F.lit(0).cast("bigint")), F.least(ea, eb)).cast("bigint")


def intersection_estimate(sketches: list[Column]) -> Column:
    """Users in all sketches: the signed sum of union estimates over every non-empty subset.

    Clamped to [0, smallest single estimate]. The cost is 2^n - 1 unions per row,
    so keep n small (the caller checks).
    """
    n = len(sketches)
    if n == 1:
        return estimate(sketches[0])
    terms = []
    for size in range(1, n + 1):
        sign = 1 if size % 2 == 1 else -1
        for subset in combinations(sketches, size):
            terms.append(estimate(union_all(list(subset))) * F.lit(sign))
    raw = terms[0]
    for t in terms[1:]:
        raw = raw + t
    smallest = F.least(*[estimate(s) for s in sketches])
    return F.least(F.greatest(raw, F.lit(0).cast("bigint")), smallest).cast("bigint")
