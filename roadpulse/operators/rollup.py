"""The daily rollup of the hourly fact and its incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.measures import exact_mean
from roadpulse.schemas import ROLLUP_COLUMNS, ROLLUP_KEYS, ROLLUP_MEASURES


def daily_rollup(fact: DataFrame, keys: list[str] = ROLLUP_KEYS) -> DataFrame:
    """One row per station, freeway, direction, district and date key (or other ``keys``).

    Means are unweighted, exact and rounded half-up once; the slowest hour is
    the least speed, zero speeds included. Sums of only nulls are null.
    """
    agg = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("hours_observed"),
        F.sum("total_flow_veh").cast("decimal(14,2)").alias("total_flow_veh"),
        exact_mean(F.col("avg_occupancy")).cast("decimal(8,6)").alias("avg_occupancy"),
        exact_mean(F.col("avg_speed_mph")).cast("decimal(6,2)").alias("avg_speed_mph"),
        F.min("avg_speed_mph").cast("decimal(6,2)").alias("peak_hour_speed_mph"),
        F.sum("delay_veh_hours").cast("decimal(14,3)").alias("total_delay_veh_hours"),
        F.sum("vmt").cast("decimal(16,3)").alias("total_vmt"),
        F.sum("vht").cast("decimal(16,3)").alias("total_vht"),
    )
    return agg.select(*keys, *ROLLUP_MEASURES)


def touched_dates(fact: DataFrame, batch_id: str) -> DataFrame:
    """Distinct date keys that ``batch_id`` added fact rows to."""
    return (fact.filter(F.col("ingest_batch_id") == F.lit(batch_id))
            .select("date_key").distinct())


def refresh_rows(fact: DataFrame, batch_id: str) -> DataFrame:
    """Rollup rows of every date ``batch_id`` touched, from all fact rows on those dates.

    The touched-date list is at most a few thousand days, so it is broadcast.
    """
    dates = F.broadcast(touched_dates(fact, batch_id))
    on_dates = fact.join(dates, "date_key", "left_semi")
    return daily_rollup(on_dates).withColumn("ingest_batch_id", F.lit(batch_id))


def last_batch_per_date(fact: DataFrame, batch_order: DataFrame) -> DataFrame:
    """date_key with the last batch in load order that added a fact row to it, and its time."""
    touched = fact.select("date_key", "ingest_batch_id").distinct()
    return (touched.join(batch_order.select("ingest_batch_id", "batch_ts"), "ingest_batch_id")
            .groupBy("date_key").agg(F.max(F.struct("batch_ts", "ingest_batch_id")).alias("_b"))
            .select("date_key", "_b.ingest_batch_id", "_b.batch_ts"))


def refreshed_in_load_order(fact: DataFrame, batch_order: DataFrame) -> DataFrame:
    """The rollup left by refreshing every batch in load order, each upserted over the last.

    Each date ends with the rows of the last batch that touched it (its refresh
    recomputes the whole date), so one pass computes it: find each date's last
    touching batch, then roll all fact rows of the date up under that batch id.
    ``batch_order`` has ``ingest_batch_id`` and ``batch_ts``.
    """
    last = last_batch_per_date(fact, batch_order)
    return daily_rollup(fact).join(last, "date_key").select(*ROLLUP_COLUMNS, "ingest_batch_id")
