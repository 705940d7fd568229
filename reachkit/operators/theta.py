"""Theta sketches of user sets, which can be intersected directly.

A HyperLogLog overlap is a difference of large estimates, so its error follows the size of both sets together. A
theta sketch keeps a sample of the users themselves: two sketches share the sampled users of the overlap, and the
error follows the overlap. Sets of up to 2^lg_k users are held whole and give exact counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 12


def estimate(sketch: Column | str) -> Column:
    """Users in a sketch; a missing or empty sketch has none."""
    return F.coalesce(F.round(F.theta_sketch_estimate(sketch)), F.lit(0)).cast("bigint")


def shared(a: Column | str, b: Column | str) -> Column:
    """Users in both sketches, never more than in either."""
    return F.least(estimate(F.theta_intersection(a, b)), estimate(a), estimate(b))


def merge(sketches: DataFrame, by: list[str], sketch_col: str = "sketch", lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One sketch per group for the users of all its sketches."""
    return sketches.groupBy(*by).agg(F.theta_union_agg(sketch_col, lg_k).alias(sketch_col))
