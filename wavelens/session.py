"""Session helpers: a local session for tests and the folders jobs write to.

Jobs never invent machine-local paths. Stored tables live under the warehouse
folder the session names (``wavelens.warehouse.dir``, else
``spark.sql.warehouse.dir``); lineage cuts and stream checkpoints live under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "wavelens.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Write options of large intermediate tables. Every task that writes or reads Parquet holds a row group in memory, and
# reading takes as much again outside the heap, which its thread keeps. The default is 128 MB.
SMALL_ROW_GROUPS = {"parquet.block.size": str(16 << 20)}


def local_session(app: str = "wavelens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which stored tables are written."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir). When neither
    is set, a ``_checkpoints`` folder inside the warehouse is registered, so the
    location is still the cluster's shared storage and never a local temp dir.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def namespace_for(source_dir: str) -> str:
    """A folder-safe name for the stored tables derived from one raw source folder: its last part and a digest of the whole path."""
    base = os.path.basename(os.path.normpath(_strip_scheme(source_dir))) or "default"
    digest = hashlib.sha1(_strip_scheme(source_dir).rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{re.sub(r'[^A-Za-z0-9_.-]', '_', base)}-{digest}"


def warehouse_path(spark: SparkSession, source_dir: str) -> str:
    """Folder of the stored tables built from the raw tables in ``source_dir``."""
    return f"{warehouse_root(spark)}/{namespace_for(source_dir)}"


def table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Location of stored table ``table`` built from the raw tables in ``source_dir``."""
    return f"{warehouse_path(spark, source_dir)}/{table}"


def stream_checkpoint(spark: SparkSession, source_dir: str, name: str, sink: str | None = None) -> str:
    """Checkpoint folder of the streaming job ``name`` over ``source_dir``.

    A checkpoint records what was already written to one sink, so it is keyed by
    the sink's location: a job writing somewhere new starts from the beginning,
    and a restarted job writing to the same place resumes.
    """
    sink = sink or table_path(spark, source_dir, name)
    digest = hashlib.sha1(sink.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{namespace_for(source_dir)}/{name}-{digest}"
