"""Session helpers: where to checkpoint and where to write job outputs.

Iterative jobs (connected components) cut their lineage with reliable
checkpoints, and jobs that must leave a table behind write it to a shared
folder. Both live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own; a cluster session without it is an error, because a
machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can read"
            )
        configured = tempfile.mkdtemp(prefix="marketgraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's written tables, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/marketgraph-{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_session(app_name: str = "marketgraph", cores: int | str = "*", shuffle_partitions: int = 8,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
