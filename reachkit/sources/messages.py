"""The site-view message stream: rows of ``topic, bus_partition, bus_offset, arrival_ts, msg_key, value``.

The same columns come from a landed message table (batch or file stream) or
from Kafka, so every downstream transform works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions.lines import value_text
from reachkit.sources.tables import VIEW_LINES, table_path

MESSAGE_COLUMNS = ["topic", "bus_partition", "bus_offset", "arrival_ts", "msg_key", "value"]


def parse_topics(topics: str | list[str] | tuple[str, ...]) -> list[str]:
    """A comma-separated list (or a sequence) of exact topic names."""
    if isinstance(topics, str):
        topics = topics.split(",")
    names = [t for t in topics if t != ""]
    if not names:
        raise ValueError("no topic given")
    return names


def landed_messages(spark: SparkSession, path: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet at ``path`` (a folder, or a single file for batch reads).

    The streaming form reads new files as they appear, with the declared schema.
    """
    if not streaming:
        return spark.read.schema(VIEW_LINES).parquet(path)
    reader = spark.readStream.schema(VIEW_LINES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # A single landed file: watch its folder, limited to that one name.
        folder, name = path.rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def text_messages(spark: SparkSession, path: str, topic: str = "site_views", streaming: bool = True,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files replayed as messages of one topic, in the landed layout.

    Each line becomes a message value. Text files carry no bus position or broker
    time, so ``bus_partition`` and ``bus_offset`` are NULL and ``arrival_ts`` is the
    processing time of the micro-batch that reads the line.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.option("wholetext", "false").text(path)
    return lines.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("int").alias("bus_partition"),
        F.lit(None).cast("bigint").alias("bus_offset"), F.current_timestamp().alias("arrival_ts"),
        F.lit(None).cast("binary").alias("msg_key"), F.encode(F.col("value"), "UTF-8").alias("value"))


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str | list[str], streaming: bool = True,
                   **options: str) -> DataFrame:
    """Messages read from Kafka, renamed to the landed layout (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(parse_topics(topics))).options(**options).load())
    return raw.select(
        F.col("topic"), F.col("partition").alias("bus_partition"), F.col("offset").alias("bus_offset"),
        F.col("timestamp").alias("arrival_ts"), F.col("key").alias("msg_key"), F.col("value"))


def select_topics(messages: DataFrame, topics: str | list[str]) -> DataFrame:
    return messages.where(F.col("topic").isin(parse_topics(topics)))


def with_value_text(messages: DataFrame) -> DataFrame:
    """Message columns without the key, plus the value decoded as UTF-8 (NULL when invalid)."""
    return messages.select("topic", "bus_partition", "bus_offset", "arrival_ts",
                           value_text(F.col("value")).alias("value_text"))


def view_lines_path(data_dir: str) -> str:
    return table_path(data_dir, "view_lines")
