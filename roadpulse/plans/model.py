"""The warehouse as one load of every reading into empty tables.

Analytic jobs that describe "the" fact or rollup use these functions: they
derive staging, station attributes, the fact and the daily rollup straight
from the raw tables, with no stored state. Station attributes are one row per
station, computed by a map-side-combined aggregation of the raw rows (no
deduplication pass); they are materialised in the shared checkpoint folder so
the route-pair list derived from them can be size-checked and broadcast
cheaply, and the only large shuffle of a job is the deduplication itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.operators import dimensions as dims
from roadpulse.operators.dedupe import batch_times, dedupe_readings
from roadpulse.operators.facts import flag_known_pairs, fact_rows, known_pairs_of
from roadpulse.operators.rollup import daily_rollup
from roadpulse.operators.stations import (current_attributes_from_raw, enrich_stations,
                                          latest_snapshot, standin_station_dimension)
from roadpulse.session import apply_job_settings, shared_scratch_root
from roadpulse.sources import tables


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (cuts lineage)."""
    shared_scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _midnight(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


class Warehouse:
    """Lazily derived tables of one full load of ``root``'s raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        apply_job_settings(spark)
        self.spark = spark
        self.root = root
        self._attrs = None

    # Raw inputs -----------------------------------------------------------
    def raw(self) -> DataFrame:
        return tables.hour_readings(self.spark, self.root)

    def snapshots(self) -> DataFrame:
        return tables.station_snapshots(self.spark, self.root)

    # Staging and stations -------------------------------------------------
    def deduped(self, period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """One row per station-hour, of a range of dates (inclusive) if one is given.

        Copies of a station-hour share their time, so the range filters the scan. Times
        outside the calendar count as the unknown date.
        """
        raw = self.raw()
        if period is not None:
            start, end = period
            time, day = F.col("sample_datetime"), dt.timedelta(days=1)
            wanted = (time >= _midnight(start)) & (time < _midnight(end + day))
            if start <= cal.UNKNOWN_DATE <= end:
                wanted |= (time < _midnight(cal.CALENDAR_START)) | (time >= _midnight(cal.CALENDAR_END + day))
            raw = raw.where(wanted)
        return dedupe_readings(raw)

    def station_attributes(self) -> DataFrame:
        """Current tracked attributes per station (from raw rows; no deduplication pass)."""
        if self._attrs is None:
            self._attrs = materialise(current_attributes_from_raw(self.raw()))
        return self._attrs

    def latest_snapshots(self) -> DataFrame:
        return latest_snapshot(self.snapshots())

    def enriched_stations(self) -> DataFrame:
        """Stand-in current stations enriched from their latest snapshot."""
        return enrich_stations(standin_station_dimension(self.station_attributes()),
                               self.latest_snapshots())

    def batch_order(self) -> DataFrame:
        return batch_times(self.raw())

    # Fact and rollup ------------------------------------------------------
    def flagged(self, period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """Deduplicated readings with ``pair_known``."""
        return flag_known_pairs(self.deduped(period), known_pairs_of(self.station_attributes()))

    def fact(self, period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        return fact_rows(self.flagged(period))

    def rollup(self) -> DataFrame:
        return daily_rollup(self.fact())

    # Generated dimensions -------------------------------------------------
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark)

    def dim_district(self) -> DataFrame:
        return dims.dim_district(self.spark)

    def dim_time_of_day(self) -> DataFrame:
        return dims.dim_time_of_day(self.spark)

    def dim_holiday(self) -> DataFrame:
        return dims.dim_holiday(self.spark)


def latest_batch_id(raw: DataFrame) -> DataFrame:
    """One-row frame with the id of the most recently loaded batch."""
    return (batch_times(raw)
            .agg(F.max(F.struct("batch_ts", "ingest_batch_id")).alias("_b"))
            .select(F.col("_b.ingest_batch_id").alias("ingest_batch_id")))
