"""Readers for the input tables of a load.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Readers
select only the columns a job needs, so Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOUR_READINGS = "hour_readings"
STATION_SNAPSHOTS = "station_snapshots"
LANDED_LINES = "landed_lines"
LANDED_FILES = "landed_files"
LOAD_LOG = "load_log"
LOAD_RUNS = "load_runs"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def hour_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw hourly readings as copied from landed files, lineage included."""
    return read_table(spark, root, HOUR_READINGS)


def station_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Raw station metadata rows, dated by their snapshot."""
    return read_table(spark, root, STATION_SNAPSHOTS)


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of landed files: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, root, LANDED_LINES)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing-area listing: ``path``, ``size_bytes``, ``modified_at``."""
    return read_table(spark, root, LANDED_FILES)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """Record of files loaded by earlier runs."""
    return read_table(spark, root, LOAD_LOG)


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Load runs in schedule order, with attempts and final state."""
    return read_table(spark, root, LOAD_RUNS)
