"""Station versions (type 2 history) derived from the whole raw table at once.

After each batch ``b`` (in load order) a station's attributes are those of its
staging row with the greatest hour. Staging keeps, per station-hour, the most
recently loaded copy, so the attributes after ``b`` are those of the greatest
(hour, load time, file, row) over every raw row loaded up to ``b``: a running
maximum over batches. A version opens at the first batch that shows the
station and at every batch whose running attributes differ from the previous
ones (null compares as -1 or ''); it closes when the next one opens.

This closed form gives the same rows as merging batch after batch into a
stored dimension (see :mod:`roadpulse.plans.load`) in one pass: an aggregate
per station and batch, then windows over a station's batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.joins import broadcast_if_small
from roadpulse.operators.stations import attributes_changed
from roadpulse.schemas import TRACKED_ATTRIBUTES

RUN_ORDER = ["sample_datetime", "ingest_ts", "file_name", "file_row_number"]


def attributes_after_each_batch(raw: DataFrame, batch_order: DataFrame) -> DataFrame:
    """One row per (station, batch that has its rows): the station's attributes after the batch
    and ``latest``, the load-order fields of the reading they come from."""
    latest = F.max(F.struct(F.struct(*RUN_ORDER).alias("latest"), *TRACKED_ATTRIBUTES)).alias("_m")
    per = (raw.groupBy("station_id", "ingest_batch_id").agg(latest)
           .join(broadcast_if_small(batch_order), "ingest_batch_id"))
    w = (Window.partitionBy("station_id").orderBy("batch_ts", "ingest_batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per.withColumn("_r", F.max("_m").over(w))
            .select("station_id", "ingest_batch_id", "batch_ts", "_r.*"))


def version_spans(raw: DataFrame, batch_order: DataFrame) -> DataFrame:
    """Every station version without a surrogate key: station_id, effective_from/to, is_current,
    the attributes it opened with, and its latest reading."""
    w = Window.partitionBy("station_id").orderBy("batch_ts", "ingest_batch_id")
    after = attributes_after_each_batch(raw, batch_order)
    before = after.select("*", F.lag("batch_ts").over(w).alias("_before"),
                          *[F.lag(c).over(w).alias(f"_old_{c}") for c in TRACKED_ATTRIBUTES])
    opens = F.col("_before").isNull() | attributes_changed("_old_", "")
    numbered = before.withColumn("_version", F.sum(opens.cast("int")).over(w))
    first = F.min(F.struct("batch_ts", "ingest_batch_id", *TRACKED_ATTRIBUTES)).alias("_f")
    spans = numbered.groupBy("station_id", "_version").agg(first, F.max("latest").alias("latest"))
    until = F.lead("_f.batch_ts").over(Window.partitionBy("station_id").orderBy("_version"))
    return spans.select("station_id", F.col("_f.batch_ts").alias("effective_from"),
                        until.alias("effective_to"), until.isNull().alias("is_current"),
                        *[F.col(f"_f.{c}").alias(c) for c in TRACKED_ATTRIBUTES], "latest")


def station_versions(raw: DataFrame, batch_order: DataFrame) -> DataFrame:
    """Every station version: station_sk, station_id, effective_from/to, is_current, attributes."""
    return version_spans(raw, batch_order).select(
        (F.monotonically_increasing_id() + 1).alias("station_sk"), "station_id", "effective_from",
        "effective_to", "is_current", "freeway", "direction_of_travel", "district",
        F.col("lane_type").alias("station_type"))
