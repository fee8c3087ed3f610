"""Session settings the jobs rely on, and where jobs may keep checkpoints.

Jobs run on whatever session the caller provides; :func:`configure` only sets what
correctness depends on (UTC session time zone) and turns on adaptive execution.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes.

    * Session time zone UTC: change times, partition values and ``es`` instants are UTC.
    * Adaptive execution with skew-join splitting and partition coalescing, so the
      shuffle partition count adapts to the data actually produced.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def recommended_settings(executors: int, cores_per_executor: int, input_bytes: int) -> dict[str, str]:
    """Session settings for a cluster run over about ``input_bytes`` of topic exports.

    * Shuffle partitions: about 200 MB of input per partition, at least two waves of
      tasks and at most 200,000 (beyond that the per-shuffle bookkeeping dominates;
      sort-based shuffles spill); adaptive execution coalesces small ones.
    * Scan splits of 128 MB, so decoding (CPU-bound JSON work) has one task per split.
    * Streaming state in RocksDB, so per-word and per-key state is not bounded by heap.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = min(200_000, max(2 * slots, input_bytes // (200 * 1024 * 1024)))
    return {
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(200 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(master: str | None = None, app_name: str = "tributary",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings through ``extra``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming checkpoints only there, so that every
    executor (and a restarted job) sees the same files.  A local session that names
    none gets a fresh temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="tributary-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")
