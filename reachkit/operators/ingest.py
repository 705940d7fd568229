"""Parsing of raw site-view messages into typed rows, with a quarantine of rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachkit.functions import lines

ACCEPTED_COLUMNS = ["topic", "bus_partition", "bus_offset", "arrival_ts", "asset_id", "user_id", "age_id",
                    "user_seg", "event_time_raw"]
REJECT_COLUMNS = ["bus_partition", "bus_offset", "arrival_ts", "value", "reason"]


def classify(messages: DataFrame, id_only: bool = False) -> DataFrame:
    """Every message with its parsed fields and ``reason`` (NULL when accepted), in one projection."""
    need = lines.ID_ONLY_FIELDS if id_only else lines.FULL_FIELDS
    parsed = lines.parsed_columns(F.col("value"), id_only)
    return messages.select(
        "topic", "bus_partition", "bus_offset", "arrival_ts", "value",
        lines.rejection_reason(F.col("value"), need).alias("reason"),
        *[c.alias(n) for n, c in parsed.items()])


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_views(messages: DataFrame, id_only: bool = False, strict: bool = False) -> DataFrame:
    """Accepted rows only. With ``strict`` a rejected line fails the job instead of being skipped."""
    c = classify(messages, id_only)
    if strict:
        c = c.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("rejected site-view line: "), F.col("reason")))))
    return accepted(c)
