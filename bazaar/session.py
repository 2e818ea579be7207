"""Session settings and shared scratch locations.

Jobs never read the wall clock and never use a machine-local folder on a
cluster: durable intermediate data (stream checkpoints, rewritten tables,
lineage cuts) goes under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all calendar arithmetic and adaptive
# execution so shuffle partition counts and skewed joins are re-planned at run
# time from real sizes.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Streaming state (click deduplication, out-of-order tolerance) lives in a
# RocksDB store on local disk, checkpointed with the query, rather than in
# executor memory. Applied only where the cluster chose no provider.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    key, rocksdb = STATE_STORE
    chosen = spark.sparkContext.getConf().contains(key)
    if not chosen and spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, rocksdb)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it, as in tests, gets a fresh private folder; a cluster must name one,
    since its machines don't see each other's folders.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        root = tempfile.mkdtemp(prefix="bazaar-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Location of one raw input table inside a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet")
