"""Reading input tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import stored

__all__ = ["ascii_lower", "read_table", "stored"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(column):
    """Lower-case A-Z only; null counts as the empty text."""
    return F.translate(F.coalesce(column, F.lit("")), _UPPER, _UPPER.lower())
