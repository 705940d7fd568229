"""Audiences: named boolean predicates over a view row.

A segment is any boolean ``Column``; the standard three are everyone with a user
id, males (gender label exactly ``M``) and ages 18-34 (age label exactly
``18-34``). Matching is exact text equality: case-sensitive and untrimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "all"
MALE = "male"
AGE_18_34 = "age_18_34"
OVERLAP = f"{MALE}&{AGE_18_34}"

# The gender code and age band the standard segments compare with.
MALE_CODE = "M"
AGE_18_34_LABEL = "18-34"

# Segment definitions are a small catalog; more than this is refused rather than collected.
MAX_SEGMENT_DEFS = 256


def standard_audiences(id_col: str = "user_id", gender_col: str = "user_seg", age_col: str = "age_id") -> dict[str, Column]:
    """'all' = rows with a user id; 'male' and 'age_18_34' = exact label matches."""
    return {
        ALL: F.col(id_col).isNotNull(),
        MALE: F.col(gender_col) == F.lit(MALE_CODE),
        AGE_18_34: F.col(age_col) == F.lit(AGE_18_34_LABEL),
    }


def segment_defs_rows(segment_defs: DataFrame) -> list[dict]:
    """Read the segment catalog (name, attribute, match value, Bloom parameters), sorted by name.

    The catalog is configuration, not data: its size is checked before it is read.
    """
    rows = segment_defs.limit(MAX_SEGMENT_DEFS + 1).collect()
    if len(rows) > MAX_SEGMENT_DEFS:
        raise ValueError(f"more than {MAX_SEGMENT_DEFS} segment definitions")
    out = [r.asDict() for r in rows]
    names = [r["segment_name"] for r in out]
    if len(set(names)) != len(names):
        raise ValueError("segment names must be unique")
    return sorted(out, key=lambda r: r["segment_name"])


def defined_audiences(defs: list[dict]) -> dict[str, Column]:
    """One predicate per catalog row: ``<attribute> == <match_value>`` exactly."""
    preds = {}
    for d in defs:
        if d["attribute"] not in ("user_seg", "age_id"):
            raise ValueError(f"unknown segment attribute {d['attribute']!r}")
        preds[d["segment_name"]] = F.col(d["attribute"]) == F.lit(d["match_value"])
    return preds


def matching_names(preds: Mapping[str, Column], id_col: str | None = None) -> Column:
    """Array of the names whose predicate a row satisfies; with ``id_col``, rows without an id match none.

    Exploding it gives one row per (row, matching segment): a fan-out bounded by
    the number of segments.
    """
    names = []
    for name, pred in preds.items():
        cond = pred if id_col is None else (pred & F.col(id_col).isNotNull())
        names.append(F.when(cond, F.lit(name)))
    return F.filter(F.array(*names), lambda x: x.isNotNull())
