"""Spark session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution with skew-join
# splitting, and no web UI. A low file-open cost lets a small file with
# several row groups be split across cores; large inputs still split at
# `spark.sql.files.maxPartitionBytes`. Streaming state (every review id ever
# seen, for instance) lives in RocksDB on local disk instead of the executor
# heap; a checkpoint keeps the provider it was started with.
DEFAULT_CONF = {
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "snapmart", **conf: str) -> SparkSession:
    """A session with the settings above; `conf` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs cut lineage and store their tables there. A local session without
    the setting gets a fresh local folder; on a cluster, machines would not see
    each other's local folders, so the setting is required there.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="snapmart-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shuffle_tasks(spark: SparkSession) -> int:
    """Number of tasks for a shuffle whose rows are sorted afterwards.

    Left to itself, Spark merges shuffle partitions by their compressed size, and
    sorting well compressed rows takes many times that. A stated number is kept.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/snapmart/{purpose}-{uuid.uuid4().hex[:12]}"
