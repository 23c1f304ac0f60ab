"""Spark session settings used by the jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock times must never move with the
# host zone, and AQE re-plans joins and partition counts at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "roadpulse",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the settings that change results (time zone, ANSI arithmetic) and those that fit the tables."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Stored readings take a fifth less room than with Spark's usual codec, in the same time.
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    # A table has a folder for each month or day. Listing them takes few tasks, not one each.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "16")
    # Readings pack into some 13 bytes each in Parquet and take over ten times that in memory, so
    # a task that sorts or groups what it scans gets a smaller part of a file than usual.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")


def shared_scratch_root(spark: SparkSession) -> str:
    """Shared folder for materialised intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; when the session has no
    checkpoint folder (a test or a laptop), it must be configured first.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared checkpoint folder: set spark.checkpoint.dir on the cluster")
        # A single-machine session has no cluster to share with: its own temp folder serves.
        root = tempfile.mkdtemp(prefix="roadpulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared scratch root for one run."""
    return f"{shared_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared scratch root and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    folder = fresh_scratch_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
