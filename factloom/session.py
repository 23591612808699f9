"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library assumes: UTC wall clock (all source times are
# UTC), adaptive execution with skew-join splitting, and partition-level overwrite
# so an upsert rewrites only the days it touches.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "factloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, BASE_CONF[key])
    # Day folders are listed by one task for each core, not by one for each folder.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(max(8, spark.sparkContext.defaultParallelism)))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory); the library never falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no shared work folder: set spark.checkpoint.dir or "
                           "SparkContext.setCheckpointDir")
    return root.rstrip("/")


def use_local_work_folder(spark: SparkSession) -> None:
    """Give a session that runs on one machine a work folder, if it has none.

    On a cluster every executor would write to a disk of its own, so there the folder
    has to be named by the cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None):
        return
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("no shared work folder: set spark.checkpoint.dir")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
