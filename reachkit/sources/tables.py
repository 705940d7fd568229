"""Declared schemas of the landed tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIEW_LINES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("bus_partition", T.IntegerType()),
    T.StructField("bus_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

SITE_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("age_id", T.StringType()),
    T.StructField("user_seg", T.StringType()),
    T.StructField("view_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_id", T.StringType()),
    T.StructField("user_seg", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("export_file", T.StringType()),
])

ASSETS = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

SEGMENT_DEFS = T.StructType([
    T.StructField("segment_name", T.StringType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("match_value", T.StringType()),
    T.StructField("bloom_hashes", T.IntegerType()),
    T.StructField("bloom_width", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "view_lines": VIEW_LINES,
    "site_views": SITE_VIEWS,
    "user_profiles": USER_PROFILES,
    "assets": ASSETS,
    "segment_defs": SEGMENT_DEFS,
    "events": EVENTS,
    "customer": CUSTOMER,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
