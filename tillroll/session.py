"""Session set-up and the shared scratch location used by writing jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join
# partitions (one product sits on ~6% of all lines, one store on ~10%).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The streamed mart keeps one state entry per mart row for all history
    # (late lines always count, so there is no watermark to drop state).
    # RocksDB keeps that state off the JVM heap and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tillroll", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``),
    which a cluster points at shared storage. Only when none is configured
    does a local session fall back to a folder under the SQL warehouse directory and
    register it as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
