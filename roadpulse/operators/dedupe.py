"""Deduplication of raw readings.

A station-hour may arrive many times: exact copies of a file, two files of one
batch, or a later batch resending corrected values. The kept copy is the most
recently loaded one: greatest ``ingest_ts``, then ``file_name``, then
``file_row_number``.

Both reductions cut each group map-side before the shuffle, so a detector
that floods one hour with thousands of rows never lands in one task whole:
``row_number() = 1`` is planned as a partial top-1 per key before the exchange
and a final one after it; ``max`` over a struct led by the ordering fields is
a partial and final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.schemas import READING_COLUMNS

LOAD_ORDER = ["ingest_ts", "file_name", "file_row_number"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   payload: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values, with ``payload``.

    With ``count_as``, also the number of input rows of the key under that name.
    """
    picked = F.max(F.struct(*[F.col(c) for c in order],
                            F.struct(*[F.col(c) for c in payload]).alias("v"))).alias("_latest")
    extra = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    out = df.groupBy(*keys).agg(picked, *extra)
    return out.select(*keys, *[F.col(f"_latest.v.{c}").alias(c) for c in payload],
                      *([count_as] if count_as else []))


def top_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values (``columns`` kept)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.select(*columns, *[c for c in order if c not in columns],
                      F.row_number().over(w).alias("_rank"))
            .filter(F.col("_rank") == 1).select(*columns))


def dedupe_readings(raw: DataFrame, count_copies: bool = False) -> DataFrame:
    """One row per (station_id, sample_datetime): the most recently loaded copy.

    Output: the twelve reading columns and ``ingest_batch_id`` (and ``n_raw``, the
    number of raw copies, with ``count_copies``).
    """
    payload = [c for c in READING_COLUMNS if c not in ("station_id", "sample_datetime")]
    keys = ["station_id", "sample_datetime"]
    if count_copies:
        return latest_per_key(raw, keys, LOAD_ORDER, payload + ["ingest_batch_id"],
                              count_as="n_raw")
    return top_per_key(raw, keys, LOAD_ORDER, keys + payload + ["ingest_batch_id"])


def dedupe_batch(raw: DataFrame, batch_id: str) -> DataFrame:
    """Deduplicate one load batch on its own; other batches do not affect it."""
    return dedupe_readings(raw.filter(F.col("ingest_batch_id") == F.lit(batch_id)))


def batch_times(raw: DataFrame) -> DataFrame:
    """One row per batch: ``ingest_batch_id``, ``batch_ts`` (its greatest ``ingest_ts``)."""
    return raw.groupBy("ingest_batch_id").agg(F.max("ingest_ts").alias("batch_ts"))
