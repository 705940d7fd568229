"""Intermediate tables that several steps of one job read, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachkit.session import new_run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the shared work folder and reads it back.

    The steps after it survive lost executors without repeating the work before it.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
