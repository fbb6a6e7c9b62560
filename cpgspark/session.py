"""Session settings and the shared work folder.

Jobs that write intermediate tables or cut lineage use the folder the cluster
names in ``spark.checkpoint.dir``.  It is read from the session; a local
session without one gets a fresh temporary folder, which is only acceptable
on a single machine.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, AQE, and co-partitioned
# joins that may reuse a hash partitioning on a subset of the join keys
# (the extraction partitions once by file and keeps that layout).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON objects with a repeated member parse as the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_local_session(cores: int = 8, shuffle_partitions: int = 8,
                        app_name: str = "cpgspark") -> SparkSession:
    """A local session with the recommended settings and the UI off."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs assume to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def broadcast_by_measured_size(spark: SparkSession) -> None:
    """Let joins broadcast a table for its measured size only, never for an estimate.

    The session's broadcast limit stays as it is.  Estimates start from compressed files
    and know nothing of how many rows a source file is parsed into, so a table estimated
    at a few megabytes can exceed the driver's memory.
    """
    limit, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    if spark.conf.get(measured, None) is None:
        spark.conf.set(measured, spark.conf.get(limit))
    spark.conf.set(limit, "-1")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the session's checkpoint directory, or ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="cpgspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_partitioned(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder together with its partitioning.

    Later joins and windows on the same keys read it without another shuffle.
    A checkpoint records the partitioning only when its plan is not adaptive,
    so adaptive execution is off in this session while the rows are written.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    broadcast_by_measured_size(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
