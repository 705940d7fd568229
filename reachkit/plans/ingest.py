"""Ingest jobs over the raw message table: topic selection, parsing, quarantine and daily quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.functions import lines
from reachkit.functions.audiences import matching_names, standard_audiences
from reachkit.functions.timecols import utc_date
from reachkit.operators import ingest
from reachkit.session import new_run_dir
from reachkit.sources import messages as msgs
from reachkit.sources.tables import read_table

VIEW_TOPIC = "site_views"
ID_TOPIC = "site_ids"

# Shared SQL fragment: every 'site_views' message with its fields ``f`` and first rejection reason (NULL = accepted).
CLASSIFIED_LINES_CTE = """
t AS (
  SELECT topic, bus_partition, bus_offset, arrival_ts, msg_key, value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
  FROM view_lines WHERE topic = 'site_views'
),
s AS (SELECT *, string_split(regexp_replace(txt, ';+$', ''), ';') AS f FROM t),
classified AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS asset_id,
         f[3] AS age_id, f[4] AS user_seg, CASE WHEN len(f) >= 5 THEN f[5] END AS event_time_raw,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
              WHEN txt IS NULL THEN 'encoding'
              WHEN len(f) < 4 THEN 'too_few_fields'
              WHEN (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END) IS NULL
                THEN 'bad_id' END AS reason
  FROM s
)"""

VIEW_STREAM_SOURCE_SQL = """
SELECT topic, bus_partition, bus_offset, arrival_ts,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS value_text
FROM view_lines WHERE topic IN ('site_views')
"""


def view_stream_source(spark: SparkSession, data_dir: str, topics: str = VIEW_TOPIC) -> DataFrame:
    """Messages of the listed topics with the value decoded as UTF-8 text (NULL when invalid)."""
    messages = msgs.landed_messages(spark, msgs.view_lines_path(data_dir))
    return msgs.with_value_text(msgs.select_topics(messages, topics))


def _line_topics(id_only: bool) -> list[str]:
    return [VIEW_TOPIC, ID_TOPIC] if id_only else [VIEW_TOPIC]


def classify_lines(spark: SparkSession, data_dir: str, id_only: bool = False) -> DataFrame:
    messages = msgs.select_topics(msgs.landed_messages(spark, msgs.view_lines_path(data_dir)), _line_topics(id_only))
    return ingest.classify(messages, id_only)


def write_parsed(classified: DataFrame, path: str) -> None:
    """One pass writes both outputs: ``outcome=accepted`` (typed rows) and ``outcome=rejected`` (quarantine)."""
    out = classified.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "accepted").select(*ingest.ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "rejected").select(*ingest.REJECT_COLUMNS)


PARSE_VIEWS_SQL = """
WITH t AS (
  SELECT topic, bus_partition, bus_offset, arrival_ts, value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
  FROM view_lines WHERE topic = 'site_views'
),
s AS (SELECT *, string_split(regexp_replace(txt, ';+$', ''), ';') AS f FROM t WHERE txt IS NOT NULL),
p AS (
  SELECT *, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS uid
  FROM s WHERE len(f) >= 4
)
SELECT topic, bus_partition, bus_offset, arrival_ts,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS asset_id,
       uid AS user_id, f[3] AS age_id, f[4] AS user_seg, CASE WHEN len(f) >= 5 THEN f[5] END AS event_time_raw
FROM p WHERE uid IS NOT NULL
"""


def parse_views(spark: SparkSession, data_dir: str, id_only: bool = False, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines into typed rows and quarantine the rest; return the accepted rows as stored.

    Full mode reads topic 'site_views' and needs 4 fields; id-only mode reads
    both topics and needs 2, leaving the labels NULL.
    """
    path = f"{out_dir or new_run_dir(spark, 'parse_views')}/lines"
    write_parsed(classify_lines(spark, data_dir, id_only), path)
    return read_accepted(spark, path)


VIEW_LINE_REJECTS_SQL = """
WITH t AS (
  SELECT bus_partition, bus_offset, arrival_ts, value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
  FROM view_lines WHERE topic = 'site_views'
),
s AS (SELECT *, string_split(regexp_replace(txt, ';+$', ''), ';') AS f FROM t)
SELECT bus_partition, bus_offset, arrival_ts, value,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN txt IS NULL THEN 'encoding'
            WHEN len(f) < 4 THEN 'too_few_fields'
            ELSE 'bad_id' END AS reason
FROM s
WHERE txt IS NULL OR len(f) < 4
   OR (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END) IS NULL
"""


def view_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of the full-mode parse: rejected lines with the first rule each breaks."""
    path = f"{out_dir or new_run_dir(spark, 'view_line_rejects')}/lines"
    write_parsed(classify_lines(spark, data_dir, id_only=False), path)
    return read_quarantine(spark, path)


VIEW_QUALITY_DAILY_SQL = """
WITH t AS (
  SELECT bus_partition, bus_offset, CAST(arrival_ts AS DATE) AS day, value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
  FROM view_lines WHERE topic = 'site_views'
),
s AS (SELECT *, string_split(regexp_replace(txt, ';+$', ''), ';') AS f FROM t),
r AS (
  SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                 WHEN txt IS NULL THEN 'encoding'
                 WHEN len(f) < 4 THEN 'too_few_fields'
                 WHEN (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END) IS NULL
                   THEN 'bad_id' END AS reason
  FROM s
)
SELECT day, count(*) AS messages,
       count(*) - count(DISTINCT (bus_partition, bus_offset)) AS copies,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'empty') AS rejected_empty,
       count(*) FILTER (WHERE reason = 'encoding') AS rejected_encoding,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS rejected_too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_id') AS rejected_bad_id,
       count(*) FILTER (WHERE reason IS NULL AND (len(f) < 5 OR f[5] = '' OR f[5] = 'time')) AS no_event_time
FROM r GROUP BY day
"""


def view_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: messages, stored copies, accepted lines, rejections by reason, lines without event time."""
    c = classify_lines(spark, data_dir, id_only=False)
    reason = F.col("reason")
    no_time = reason.isNull() & (F.col("event_time_raw").isNull() | F.col("event_time_raw").isin("", "time"))
    return c.groupBy(utc_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count(F.lit(1)) - F.count_distinct("bus_partition", "bus_offset")).alias("copies"),
        F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == r).alias(f"rejected_{r}") for r in lines.REASONS],
        F.count_if(no_time).alias("no_event_time"))


EXACT_UNION_SQL = """
WITH t AS (
  SELECT arrival_ts, value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
  FROM view_lines WHERE topic = 'site_views'
),
s AS (SELECT *, string_split(regexp_replace(txt, ';+$', ''), ';') AS f FROM t WHERE txt IS NOT NULL),
l AS (
  SELECT arrival_ts, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS user_id,
         f[3] AS age_id, f[4] AS user_seg, 'lines' AS src
  FROM s WHERE len(f) >= 4
),
u AS (
  SELECT arrival_ts, user_id, age_id, user_seg, 'views' AS src FROM site_views
  UNION ALL SELECT * FROM l WHERE user_id IS NOT NULL
),
a AS (
  SELECT 'all' AS audience, * FROM u WHERE user_id IS NOT NULL
  UNION ALL SELECT 'male', * FROM u WHERE user_id IS NOT NULL AND user_seg = 'M'
  UNION ALL SELECT 'age_18_34', * FROM u WHERE user_id IS NOT NULL AND age_id = '18-34'
)
SELECT audience, user_id, min(arrival_ts) AS first_seen,
       bool_or(src = 'views') AS in_views, bool_or(src = 'lines') AS in_lines
FROM a GROUP BY audience, user_id
"""


def exact_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen set per audience over landed views and accepted raw lines together, with the source of each."""
    views = read_table(spark, data_dir, "site_views").select(
        "arrival_ts", "user_id", "age_id", "user_seg", F.lit(True).alias("v"), F.lit(False).alias("l"))
    parsed = ingest.accepted(classify_lines(spark, data_dir, id_only=False)).select(
        "arrival_ts", "user_id", "age_id", "user_seg", F.lit(False).alias("v"), F.lit(True).alias("l"))
    both = views.unionByName(parsed)
    preds = standard_audiences()
    tagged = both.withColumn("audience", F.explode(matching_names(preds, "user_id")))
    return tagged.groupBy("audience", "user_id").agg(
        F.min("arrival_ts").alias("first_seen"), F.bool_or("v").alias("in_views"), F.bool_or("l").alias("in_lines"))
