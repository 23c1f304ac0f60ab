"""Keyed table maintenance on immutable files: upsert and insert-missing.

Parquet tables cannot be updated in place, so a MERGE becomes a set of rows
to write: the target's rows whose key the source does not carry, plus the
source rows. Callers write the result over the partitions it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows not matched by ``source`` on ``keys``, then every source row.

    Matched rows are replaced whole (nulls included); nothing is deleted.
    """
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key is absent from ``target`` (the rows to append)."""
    return source.join(target.select(*keys), keys, "left_anti")
