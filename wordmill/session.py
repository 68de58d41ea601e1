"""Spark session and shared working folders.

Jobs that write tables, stream checkpoints or intermediate results put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that every executor
sees them and a lost executor never takes committed data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "wordmill",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings wordmill jobs expect.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run time.
    The session time zone is UTC because every timestamp in the tables is UTC. Stream
    state (running counts hold one entry per word) lives in RocksDB, off the JVM heap,
    with changelog checkpoints so a batch uploads only what changed.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, laptops), a private
    folder is created and registered as the checkpoint folder. On a cluster the setting
    is required, because a machine-local folder would not survive an executor loss.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="wordmill-")
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/wordmill/{label}-{uuid.uuid4().hex[:12]}"
