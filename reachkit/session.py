"""Session helpers and the shared work folder used for state, stored filters and sketches."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on or benefits from. Adaptive execution sizes
# shuffle partitions from measured map output (about 128 MB each), splits skewed join
# partitions (a shared account can hold a large share of all views), and turns joins with
# small measured sides into broadcasts. Scans split files into 128 MB partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Streaming state (exact first-seen users, message identities, per-user counts) can hold one
    # entry per user: keep it in RocksDB on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "reachkit", shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Deals rows by ``keys`` over all of the session's shuffle partitions.

    Without a fixed number, adaptive execution joins partitions until there are about as many as cores, and the
    memory of a task that sorts or hashes its rows grows with the table.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job output: the cluster's ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path that every executor can
    reach. Only a local master without the setting gets a private temporary
    folder, which is then registered as the checkpoint folder as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reachkit jobs")
        root = tempfile.mkdtemp(prefix="reachkit-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/reachkit/{job}/run-{uuid.uuid4().hex[:12]}"
