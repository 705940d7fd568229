"""Streaming jobs on small landed batches: per-batch reports, empty batches, restarts and replays."""

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F
from reachkit.sources.messages import landed_messages
from reachkit.sources.tables import VIEW_LINES
from tests.streams import  write_batch

T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)

METHODS = [{"approx": True}, {"approx": False, "exact": True}, {"approx": True, "exact": True}]
# Made-up users of each batch, and those of a batch after a restart.
SEQUENCE = [list(range(0, 100)), list(range(50, 150)), [], [5, 5, 7, 155]]
AFTER_RESTART = list(range(140, 200))


def close(got, want, method, union):
    return got == want if method == "exact" else abs(got - want) <= max(2, 0.05 * union)


def split_view_lines(spark, data_dir, folder, parts=3):
    """Land the message table as ``parts`` files in arrival order (one micro-batch each)."""
    rows = spark.read.schema(VIEW_LINES).parquet(f"{data_dir}/view_lines.parquet").orderBy("arrival_ts").collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = [tuple(r) for r in rows[i * size:(i + 1) * size]]
        write_batch(folder, f"part{i}", [(t, p, o, a, k, v) for t, p, o, a, k, v in chunk])


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    split_view_lines(spark, sf001, folder)
    return folder


def stream_of(spark, folder, topics=("site_views",)):
    return landed_messages(spark, folder, streaming=True, max_files_per_trigger=1).where(
        F.col("topic").isin(list(topics)))


def test_stream_source_equals_batch_source(spark, sf001, landed, scratch):
    from reachkit.sources import messages as msgs

    stream = msgs.with_value_text(msgs.select_topics(
        msgs.landed_messages(spark, landed, streaming=True, max_files_per_trigger=1), "site_views,site_ids"))
    out = f"{scratch}/source"
    q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    want = msgs.with_value_text(msgs.select_topics(msgs.landed_messages(spark, f"{sf001}/view_lines.parquet"),
                                                   "site_views,site_ids"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
