"""Spark session and shared-folder helpers.

Jobs cut long lineages with reliable checkpoints and write their tables
under the shared folder that the cluster names in ``spark.checkpoint.dir``.
A local session without that setting (tests, a laptop) gets a fresh
temporary folder; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "martforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.compression.codec", "zstd")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; set to a fresh temporary folder only for a local
    session that has none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="martforge-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage, freezes non-deterministic values, survives the
    loss of executors, and lets later readers prune columns and see the
    table's real size.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    """A sortable, unique id for a build or a scratch area."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for tables a job writes."""
    root = shared_root(spark)
    return join_path(root, "work", f"{purpose}-{new_run_id()}")


def join_path(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = out + "/" + part.strip("/")
    return out


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
