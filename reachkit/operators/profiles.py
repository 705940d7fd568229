"""User-table rows: validation, the current profile per user, and each user's validity history.

The current profile is the row with the greatest ``updated_at``; ties go to the
greatest ``export_file``, then the greatest ``age_id`` and ``user_seg`` (binary
order, NULL lowest). That choice is a maximum, so merging exports is order-free
and idempotent, and it is computed with a partial aggregate per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from reachkit.functions.audiences import matching_names

PROFILE_COLUMNS = ["user_id", "age_id", "user_seg", "updated_at", "export_file"]
HISTORY_COLUMNS = ["user_id", "valid_from", "valid_to", "age_id", "user_seg", "export_file", "is_current"]

# The labels a clean export may carry; NULL (unknown) is allowed as well.
ALLOWED_AGE_BANDS = ["12-17", "18-34", "35-49", "50-64", "65+"]
ALLOWED_GENDERS = ["M", "F"]


def validate(rows: DataFrame) -> DataFrame:
    """Rows with a label outside the allowed sets, with ``problem`` = 'age', 'gender' or 'both'."""
    bad_age = F.col("age_id").isNotNull() & ~F.col("age_id").isin(ALLOWED_AGE_BANDS)
    bad_gender = F.col("user_seg").isNotNull() & ~F.col("user_seg").isin(ALLOWED_GENDERS)
    problem = F.when(bad_age & bad_gender, "both").when(bad_age, "age").when(bad_gender, "gender")
    return rows.select("user_id", "updated_at", "export_file", "age_id", "user_seg",
                       problem.alias("problem")).where(F.col("problem").isNotNull())


def current_profiles(rows: DataFrame) -> DataFrame:
    """One row per user: the most recently updated record under the tie rules."""
    best = F.max(F.struct("updated_at", "export_file", "age_id", "user_seg")).alias("b")
    return rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(best).select(
        "user_id", "b.age_id", "b.user_seg", "b.updated_at", "b.export_file")


def merge_current(current: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Merge an export into a current-profile table: new users are inserted, older rows replaced."""
    return current_profiles(current.select(*PROFILE_COLUMNS).unionByName(export_rows.select(*PROFILE_COLUMNS)))


def versions(rows: DataFrame) -> DataFrame:
    """One row per (user, updated_at), chosen by the same tie rules as the current profile."""
    best = F.max(F.struct("export_file", "age_id", "user_seg")).alias("b")
    return rows.where(F.col("user_id").isNotNull()).groupBy("user_id", "updated_at").agg(best).select(
        "user_id", "updated_at", "b.age_id", "b.user_seg", "b.export_file")


def history(rows: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid from its update until the user's next one.

    Rows are hash-partitioned by user once; choosing each version and the window
    over a user's versions (bounded by the number of exports) reuse that layout.
    """
    v = versions(rows.repartition("user_id"))
    nxt = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    return v.select("user_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
                    "age_id", "user_seg", "export_file").withColumn("is_current", F.col("valid_to").isNull())


def merge_history(stored: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Fold new export rows into a stored history, recomputing only the users they touch."""
    touched = export_rows.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    as_rows = stored.select("user_id", "age_id", "user_seg", F.col("valid_from").alias("updated_at"), "export_file")
    redo = as_rows.join(touched, "user_id", "left_semi").unionByName(export_rows.select(*PROFILE_COLUMNS))
    keep = stored.join(touched, "user_id", "left_anti")
    return keep.select(*HISTORY_COLUMNS).unionByName(history(redo).select(*HISTORY_COLUMNS))


def memberships(rows: DataFrame, preds: dict[str, F.Column], name: str = "segment_name") -> DataFrame:
    """Distinct (segment, user) pairs for rows matching each segment's predicate."""
    return (rows.where(F.col("user_id").isNotNull()).select("user_id", F.explode(matching_names(preds)).alias(name))
            .distinct())
