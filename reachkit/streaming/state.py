"""Durable state helpers: tables written per batch so that a replayed batch rewrites, never duplicates."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds at least one visible file (works for checkpoint folders too)."""
    try:
        return spark.read.format("binaryFile").load(path).select("path").limit(1).count() > 0
    except AnalysisException:
        return False


def completed_keys(spark: SparkSession, path: str, key: str) -> list:
    """Partition values already written under ``path`` (empty when nothing was written)."""
    if not path_exists(spark, path):
        return []
    return [r[0] for r in spark.read.parquet(path).select(key).distinct().collect()]


def write_partition(df: DataFrame, path: str, key: str, value) -> None:
    """Replace the ``key=value`` partition of a table with ``df`` (idempotent per batch).

    The partition folder is written directly, so no other partition is touched
    and a rerun of the same batch simply rewrites it. ``value`` is an integer
    or a date, whose folder names need no escaping.
    """
    df.drop(key).write.mode("overwrite").parquet(f"{path}/{key}={value}")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
