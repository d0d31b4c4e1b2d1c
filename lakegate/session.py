"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "lakegate",
    partition_bytes: str = "256m",
) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on.

    On a cluster, pass the cluster's master and a shuffle partition count of
    roughly (largest shuffle size / ``partition_bytes``); adaptive execution
    then coalesces small partitions towards ``partition_bytes`` and splits
    skewed ones. Parquet scans are split at the same size, so every task
    reads and shuffles a bounded amount and spills predictably.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, change logs and stream checkpoints.

    Taken from ``spark.checkpoint.dir``. When that is unset, a local session
    gets a fresh temporary folder (and the setting is filled in); a cluster
    session must name a shared folder, because a machine-local folder is not
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for snapshots and checkpoints")
        root = tempfile.mkdtemp(prefix="lakegate-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/lakegate/{name}-{uuid.uuid4().hex[:12]}"


def local_dir(path: str) -> str | None:
    """The local file-system form of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
