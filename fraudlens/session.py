"""Session settings and the shared work folder used to cut lineage.

Intermediate tables (feature table, star schema, model files) are written
under the cluster's ``spark.checkpoint.dir``, a folder every executor can
reach, so a lost executor never loses a stage that later jobs depend on.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on. They are safe to set on a running session.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles still spread over the cores: the per-row work after them
    # (hashing, localisation) is CPU-bound. Large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state may outgrow memory: it lives on disk, and a batch saves only its changes.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above; static settings stay with whoever built the session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster the folder must be set by the deployment (``spark.checkpoint.dir``).
    A local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudlens-ckpt-"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path under the checkpoint root that no other run uses."""
    return join_path(checkpoint_root(spark), "fraudlens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
