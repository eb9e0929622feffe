"""Session settings and the shared work folder.

Jobs that must write before they can return a result (sinks, staging,
streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes written results with it.  Only when the setting is
absent, as on a laptop or in tests, is a fresh local folder created and set.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Settings that suit the jobs of this package at any scale: adaptive query
# execution re-plans joins and partition counts from runtime sizes, splits
# skewed join partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (one row per distinct tap id) lives in RocksDB on local
    # disk of the executors rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "faretap", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings applied.

    Without ``master`` the cluster's own setting (``spark-submit --master``)
    is used, and ``local[*]`` only when none is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    else:
        SparkContext._ensure_initialized()
        if not SparkConf().contains("spark.master"):
            builder = builder.master("local[*]")
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; on a local master, a new local folder if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="faretap-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
