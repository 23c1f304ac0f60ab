"""Published jobs: each takes ``(spark, tables_root)`` and returns a DataFrame.

``tables_root`` is the folder holding the input tables (``hour_readings``,
``station_snapshots``, ``landed_lines``, ``landed_files``, ``load_log``,
``load_runs``), each one Parquet dataset named ``<table>.parquet``. Optional
keyword parameters carry the defaults described on each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.operators import dimensions as dims
from roadpulse.operators.dedupe import dedupe_batch as dedupe_one_batch
from roadpulse.operators.dedupe import dedupe_readings
from roadpulse.operators.facts import flag_known_pairs, known_pairs_of, loss_reason
from roadpulse.operators.rollup import refresh_rows, refreshed_in_load_order
from roadpulse.operators.stations import (changed_station_attributes,
                                          current_attributes_from_raw, freeway_pairs,
                                          latest_station_attributes, number_rows)
from roadpulse.operators.versions import station_versions
from roadpulse.plans import (configurations, corrections, forecast, history, jams, landing, load, monitoring,
                             patterns, reports, storage, views)
from roadpulse.plans.model import Warehouse, latest_batch_id
from roadpulse.schemas import ROLLUP_COLUMNS, VERSION_ROLLUP_COLUMNS
from roadpulse.session import apply_job_settings, fresh_scratch_folder, stored
from roadpulse.sources import files, landed, tables

# --------------------------------------------------------------------------
# Generated dimensions


def dim_date_calendar(spark: SparkSession, root: str, start: dt.date = cal.CALENDAR_START,
                      end: dt.date = cal.CALENDAR_END) -> DataFrame:
    """Date dimension from ``start`` to ``end`` plus the unknown-date row (5,845 rows)."""
    apply_job_settings(spark)
    return dims.dim_date(spark, start, end)


def dim_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """The 24-row hour-of-day dimension."""
    apply_job_settings(spark)
    return dims.dim_time_of_day(spark)


def dim_district(spark: SparkSession, root: str) -> DataFrame:
    """The 12-row district dimension."""
    apply_job_settings(spark)
    return dims.dim_district(spark)


def dim_holiday_calendar(spark: SparkSession, root: str, years=dims.HOLIDAY_YEARS) -> DataFrame:
    """Holiday dimension with observed days (70 rows for 2022-2026)."""
    apply_job_settings(spark)
    return dims.dim_holiday(spark, years)


# --------------------------------------------------------------------------
# Staging


def _batch_or_latest(spark: SparkSession, raw: DataFrame, batch_id: str | None) -> str:
    if batch_id is not None:
        return batch_id
    row = latest_batch_id(raw).first()
    return row[0] if row else ""


def dedupe_batch(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """One batch reduced to one row per station-hour (default: the latest batch)."""
    w = Warehouse(spark, root)
    raw = w.raw()
    return dedupe_one_batch(raw, _batch_or_latest(spark, raw, batch_id))


def merge_staging_batches(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated staging table after every batch is merged in load order."""
    return Warehouse(spark, root).deduped()


# --------------------------------------------------------------------------
# Stations


def station_latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each station's tracked attributes from its latest reading, first/last seen and hours."""
    return latest_station_attributes(Warehouse(spark, root).deduped())


def station_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each station's latest metadata snapshot and its number of snapshot dates."""
    return Warehouse(spark, root).latest_snapshots()


def changed_stations(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Stations whose tracked attributes change when ``batch_id`` is merged (default: latest)."""
    w = Warehouse(spark, root)
    raw = w.raw()
    b = _batch_or_latest(spark, raw, batch_id)
    t = raw.filter(F.col("ingest_batch_id") == b).agg(F.max("ingest_ts")).first()[0]
    before = current_attributes_from_raw(raw.filter(F.col("ingest_ts") < F.lit(t)))
    after = current_attributes_from_raw(raw.filter(F.col("ingest_ts") <= F.lit(t)))
    return changed_station_attributes(before, after)


def station_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Every station version after merging all batches in load order (closed form)."""
    w = Warehouse(spark, root)
    return station_versions(w.raw(), w.batch_order())


def enrich_current_stations(spark: SparkSession, root: str) -> DataFrame:
    """Current stations with metadata from their latest snapshot."""
    return Warehouse(spark, root).enriched_stations().select(
        "station_id", "station_name", "latitude", "longitude", "length_mi", "lane_count",
        "state_pm", "abs_pm", "county_id", "city_id")


def merge_freeways(spark: SparkSession, root: str) -> DataFrame:
    """Freeway dimension of route-direction pairs on current stations."""
    pairs = freeway_pairs(Warehouse(spark, root).station_attributes())
    keyed = number_rows(pairs, ["freeway_number", "direction_of_travel"], name="freeway_sk")
    return keyed.select("freeway_sk", "freeway_number", "direction_of_travel", "freeway_label",
                        "district")


def current_station_directory(spark: SparkSession, root: str) -> DataFrame:
    """Current stations with attributes, latest metadata, district names and a mainline flag."""
    w = Warehouse(spark, root)
    listing = views.station_listing(w.station_attributes(), w.enriched_stations())
    districts = F.broadcast(w.dim_district().select(
        F.col("district").cast("int").alias("district"), "district_name", "region"))
    return (listing.join(districts, "district", "left")
            .select("station_id", "station_name", "freeway", "direction_of_travel", "district",
                    "district_name", "region", "station_type", "lane_count", "latitude",
                    "longitude", F.coalesce(F.col("station_type") == "ML", F.lit(False))
                    .alias("is_mainline")))


# --------------------------------------------------------------------------
# Fact and rollup


def load_fact_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly fact of one load of every reading into an empty warehouse."""
    return Warehouse(spark, root).fact()


def reading_measures(spark: SparkSession, root: str) -> DataFrame:
    """Delay, vehicle-miles and vehicle-hours for every deduplicated reading."""
    from roadpulse.functions.measures import with_measures
    return with_measures(Warehouse(spark, root).deduped()).select(
        "station_id", "sample_datetime", "delay_min_per_veh", "delay_veh_hours", "vmt", "vht")


def unloadable_readings(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated readings that never reach the fact or the views, with the first reason."""
    flagged = Warehouse(spark, root).flagged()
    return (flagged.select("station_id", "sample_datetime", loss_reason().alias("reason"),
                           "ingest_batch_id")
            .filter(F.col("reason").isNotNull()))


def daily_station_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup of the hourly fact."""
    return Warehouse(spark, root).rollup()


def refresh_daily_rollup(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Rollup rows of every date the batch touched (default: the latest batch)."""
    w = Warehouse(spark, root)
    return refresh_rows(w.fact(), _batch_or_latest(spark, w.raw(), batch_id))


# --------------------------------------------------------------------------
# Views


def day_vs_night(spark: SparkSession, root: str) -> DataFrame:
    """Daylight against night traffic by date and district."""
    w = Warehouse(spark, root)
    return views.day_vs_night(w.fact(), w.dim_date(), w.dim_district())


def wait_by_freeway_hour(spark: SparkSession, root: str) -> DataFrame:
    """Speed, delay and flow by date, route, district and hour of day."""
    w = Warehouse(spark, root)
    return views.wait_by_freeway_hour(w.fact(), w.dim_date(), w.dim_district(),
                                      w.dim_time_of_day())


def holiday_vs_normal(spark: SparkSession, root: str) -> DataFrame:
    """Holiday against ordinary days per date, route and district."""
    w = Warehouse(spark, root)
    return views.holiday_vs_normal(w.rollup(), w.dim_date(), w.dim_district(), w.dim_holiday())


def _station_fields(w: Warehouse) -> DataFrame:
    return views.station_listing(w.station_attributes(), w.enriched_stations())


def top_bottlenecks(spark: SparkSession, root: str, min_days: int = 10) -> DataFrame:
    """Mainline station-years ranked by total delay, with at least ``min_days`` days."""
    w = Warehouse(spark, root)
    return views.top_bottlenecks(w.rollup(), _station_fields(w), w.dim_district(), min_days)


def district_summary(spark: SparkSession, root: str) -> DataFrame:
    """Districts by year and month."""
    w = Warehouse(spark, root)
    return views.district_summary(w.rollup(), w.dim_date(), w.dim_district())


# --------------------------------------------------------------------------
# Reports


def delay_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Total delay by day of month and time class."""
    return reports.delay_by_day_of_month(day_vs_night(spark, root))


def weekday_time_class_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Sum of mean delay per vehicle by day name and time class."""
    return reports.weekday_time_class_heatmap(day_vs_night(spark, root))


def weekday_vs_weekend(spark: SparkSession, root: str) -> DataFrame:
    """Sum of mean delay per vehicle, weekdays against weekends."""
    return reports.weekday_vs_weekend(day_vs_night(spark, root))


def raw_rows_by_year(spark: SparkSession, root: str,
                     years=("2019-2025",)) -> DataFrame:
    """Raw reading rows per requested year (default 2019 through 2025)."""
    return reports.raw_rows_by_year(spark, Warehouse(spark, root).raw(), years)


def daily_rows_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup rows per year, ascending."""
    return reports.daily_rows_by_year(Warehouse(spark, root).rollup())


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the hourly fact and the daily rollup."""
    w = Warehouse(spark, root)
    return reports.table_row_counts(w.fact(), w.rollup())


def yearly_delay_trend(spark: SparkSession, root: str, baseline_year: int = 2019) -> DataFrame:
    """Fact rows and delay per year relative to ``baseline_year``."""
    return reports.yearly_delay_trend(Warehouse(spark, root).fact(), baseline_year)


def top_n_bottlenecks(spark: SparkSession, root: str, n: int = 20,
                      min_days: int = 10) -> DataFrame:
    """The ``n`` worst station-years of the bottleneck ranking, with rank."""
    return reports.top_n_bottlenecks(top_bottlenecks(spark, root, min_days), n)


def district_summary_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Up to ``n`` district summary rows, unordered."""
    return reports.preview(district_summary(spark, root), n)


def day_vs_night_for_period(spark: SparkSession, root: str,
                            start_date: dt.date = dt.date(2023, 1, 1),
                            end_date: dt.date = dt.date(2023, 12, 31),
                            district: int | None = None) -> DataFrame:
    """Day-versus-night rows of a date range and optional district (default: 2023)."""
    w = Warehouse(spark, root)
    rows = views.day_vs_night(w.fact((start_date, end_date)), w.dim_date(), w.dim_district())
    return reports.day_vs_night_for_period(rows, start_date, end_date, district)


def holiday_vs_weekday_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each holiday's delay against same-weekday ordinary days of its year."""
    return reports.holiday_vs_weekday_baseline(holiday_vs_normal(spark, root))


def delay_p95_by_freeway(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th-percentile daily station delay per route, district and year."""
    return reports.delay_p95_by_freeway(Warehouse(spark, root).rollup())


# --------------------------------------------------------------------------
# Monitoring


def late_rows_by_batch(spark: SparkSession, root: str, late_days: int = 45) -> DataFrame:
    """Per batch: rows, late rows, future rows and sample range."""
    return monitoring.late_rows_by_batch(Warehouse(spark, root).raw(), late_days)


def corrected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours delivered by several batches and whether values changed."""
    w = Warehouse(spark, root)
    return monitoring.corrected_readings(w.raw(), w.batch_order())


def batch_dedupe_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: raw rows, exact repeats, new and replaced station-hours."""
    w = Warehouse(spark, root)
    return monitoring.batch_dedupe_stats(w.raw(), w.batch_order())


def station_feed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per station: raw volume, share, distinct hours, rows per hour and batches."""
    return monitoring.station_feed_volume(Warehouse(spark, root).raw())


def load_log_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per file in the load record: latest status, attempts and failures."""
    apply_job_settings(spark)
    return monitoring.load_log_latest_status(tables.load_log(spark, root))


def run_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: run attempts, final state and recovery."""
    apply_job_settings(spark)
    return monitoring.run_attempts(tables.load_runs(spark, root))


def station_metadata_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stations with readings, metadata or both."""
    w = Warehouse(spark, root)
    return monitoring.station_metadata_coverage(w.raw(), w.snapshots())


def snapshot_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot dates where lane count, type or coordinates drifted."""
    return monitoring.snapshot_attribute_changes(Warehouse(spark, root).snapshots())


def approx_stations_per_district_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and estimated reporting stations per district and month."""
    return monitoring.approx_stations_per_district_month(Warehouse(spark, root).raw())


def load_health_checks(spark: SparkSession, root: str) -> DataFrame:
    """Troubleshooting counts of one full load, with a status word."""
    w = Warehouse(spark, root)
    flagged = flag_known_pairs(dedupe_readings(w.raw(), count_copies=True),
                               known_pairs_of(w.station_attributes()))
    return monitoring.load_health_checks(flagged)


def rollup_matches_fact(spark: SparkSession, root: str) -> DataFrame:
    """Per date: the fact against the rollup left by refreshing every batch in order."""
    w = Warehouse(spark, root)
    fact = w.fact()
    return monitoring.rollup_matches_fact(fact, refreshed_in_load_order(fact, w.batch_order()))


def station_version_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per station: versions, current versions, breaks and an ok flag."""
    return monitoring.station_version_integrity(station_scd2_history(spark, root))


# --------------------------------------------------------------------------
# Landed files


def copy_hourly_files(spark: SparkSession, root: str, batch_id: str = landed.DEFAULT_BATCH_ID,
                      run_ts: dt.datetime = landed.DEFAULT_RUN_TS) -> DataFrame:
    """Typed raw reading rows of every landed hourly file line that loads."""
    apply_job_settings(spark)
    accepted, _ = landed.parse_hourly_lines(tables.landed_lines(spark, root), batch_id, run_ts)
    return accepted


def copy_meta_files(spark: SparkSession, root: str, batch_id: str = landed.DEFAULT_BATCH_ID,
                    run_ts: dt.datetime = landed.DEFAULT_RUN_TS) -> DataFrame:
    """Typed raw metadata rows of every landed metadata file line that loads."""
    apply_job_settings(spark)
    accepted, _ = landed.parse_meta_lines(tables.landed_lines(spark, root), batch_id, run_ts)
    return accepted


def rejected_hourly_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed hourly lines the load rejects, with the first reason."""
    apply_job_settings(spark)
    _, rejected = landed.parse_hourly_lines(tables.landed_lines(spark, root))
    return rejected


def rejected_meta_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed metadata lines the load rejects, with the first reason."""
    apply_job_settings(spark)
    _, rejected = landed.parse_meta_lines(tables.landed_lines(spark, root))
    return rejected


def copy_load_results(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines parsed, rows loaded and rejected, status and first bad line."""
    apply_job_settings(spark)
    return landed.copy_results(tables.landed_lines(spark, root))


def ingest_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed hourly and metadata files that still need loading, with the reason."""
    apply_job_settings(spark)
    return files.new_files(tables.landed_files(spark, root), tables.load_log(spark, root))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files and bytes per kind and year."""
    apply_job_settings(spark)
    return files.file_inventory(tables.landed_files(spark, root))


def backfill_years(spark: SparkSession, root: str, years="all") -> DataFrame:
    """Landed files of the requested years (default: every year found)."""
    apply_job_settings(spark)
    return files.files_of_years(spark, tables.landed_files(spark, root), years)


# --------------------------------------------------------------------------
# Stored warehouse loads


def _stored_warehouse(spark: SparkSession, folder: str | None,
                      grain: str = "month") -> load.StoredWarehouse:
    return load.StoredWarehouse(spark, folder or fresh_scratch_folder(spark, "warehouse"), grain)


def run_batch(spark: SparkSession, root: str, batch_id: str = "full-load",
              run_ts: dt.datetime = dt.datetime(2026, 1, 15, 2, 0, 0),
              folder: str | None = None, with_metadata: bool = True,
              grain: str = "month") -> DataFrame:
    """Load every raw reading (and snapshot) as one batch into an empty warehouse.

    Returns the stored daily rollup. The warehouse goes to ``folder`` or to a
    new folder under the shared checkpoint root.
    """
    apply_job_settings(spark)
    wh = _stored_warehouse(spark, folder, grain)
    raw = tables.hour_readings(spark, root).withColumn("ingest_batch_id", F.lit(batch_id))
    meta = tables.station_snapshots(spark, root).withColumn("ingest_batch_id", F.lit(batch_id))
    load.run_batch(wh, raw, batch_id, run_ts, meta if with_metadata else None)
    return wh.read("rollup").select(*ROLLUP_COLUMNS, "ingest_batch_id")


def _replayed_fact(wh: load.StoredWarehouse) -> DataFrame:
    return wh.read("fact").select("station_id", "version_from", "sample_datetime",
                                  "ingest_batch_id", "district", "date_key", "avg_speed_mph",
                                  "total_flow_veh", "delay_veh_hours", "vmt")


def run_all_batches(spark: SparkSession, root: str, folder: str | None = None,
                    grain: str = "month") -> DataFrame:
    """Replay every batch in load order through the whole load; returns the stored fact
    with each row's station version start."""
    apply_job_settings(spark)
    wh = _stored_warehouse(spark, folder, grain)
    load.replay(wh, tables.hour_readings(spark, root), tables.station_snapshots(spark, root))
    return _replayed_fact(wh)


def station_scd2_merge(spark: SparkSession, root: str, folder: str | None = None,
                       grain: str = "month") -> DataFrame:
    """Replay every batch's station step in load order; returns the stored station dimension.

    The dimension is written after each batch, from the per-station latest
    attributes kept alongside it.
    """
    apply_job_settings(spark)
    wh = _stored_warehouse(spark, folder, grain)
    load.replay(wh, tables.hour_readings(spark, root), steps=("stations",))
    return wh.read("dim_station").select(
        "station_sk", "station_id", "effective_from", "effective_to", "is_current", "freeway",
        "direction_of_travel", "district", "station_type")


def recovered_batch(runs: DataFrame) -> str | None:
    """The first batch (by schedule) with a failed attempt followed by a success."""
    rows = (monitoring.run_attempts(runs).filter("recovered")
            .orderBy("first_started").select("ingest_batch_id").limit(1).collect())
    return rows[0][0] if rows else None


def restart_failed_run(spark: SparkSession, root: str, batch_id: str | None = None,
                       stop_after: str = "fact", folder: str | None = None,
                       grain: str = "month") -> DataFrame:
    """Replay every batch; the retried one's first attempt stops after ``stop_after`` and is
    rerun under the same id before later batches. Returns that batch's fact rows."""
    apply_job_settings(spark)
    b = batch_id or recovered_batch(tables.load_runs(spark, root))
    wh = _stored_warehouse(spark, folder, grain)
    load.replay(wh, tables.hour_readings(spark, root), tables.station_snapshots(spark, root),
                interrupt=(b, stop_after))
    return _replayed_fact(wh).filter(F.col("ingest_batch_id") == F.lit(b))


def season_aware_daylight(spark: SparkSession, root: str) -> DataFrame:
    """Daylight against night by district and date, split at each date's sunrise and sunset."""
    w = Warehouse(spark, root)
    return views.season_aware_day_vs_night(w.fact(), views.district_places(w.latest_snapshots()),
                                           w.dim_date(), w.dim_district())


def publish_view_extracts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Register the five views by name, save the two hourly-grain views as extracts,
    and report each view's row count."""
    apply_job_settings(spark)
    published = {
        "wait_by_freeway_hour": wait_by_freeway_hour(spark, root),
        "holiday_vs_normal": holiday_vs_normal(spark, root),
        "day_vs_night": day_vs_night(spark, root),
        "top_bottlenecks": top_bottlenecks(spark, root),
        "district_summary": district_summary(spark, root),
    }
    extracts = load.publish_views(spark, published, ("wait_by_freeway_hour", "day_vs_night"),
                                  folder or fresh_scratch_folder(spark, "extracts"))
    return extracts


def peak_period_delay_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Delay and mean speed per district, month and peak period (AM peak, midday, ...)."""
    w = Warehouse(spark, root)
    return views.peak_period_delay(w.fact(), w.dim_time_of_day(), w.dim_district())


# --------------------------------------------------------------------------
# A warehouse with a history: later changes to what is stored


def _warehouse_with_history(spark: SparkSession, root: str, folder: str | None,
                            with_metadata: bool = True) -> load.StoredWarehouse:
    """A new warehouse as all batches of ``root`` leave it one after the other."""
    apply_job_settings(spark)
    wh = _stored_warehouse(spark, folder)
    history.load_history(wh, tables.hour_readings(spark, root),
                         tables.station_snapshots(spark, root) if with_metadata else None)
    return wh


def versioned_daily_rollup(spark: SparkSession, root: str, folder: str | None = None,
                           one_by_one: int = 3) -> DataFrame:
    """The stored daily rollup per station version after all batches.

    The last ``one_by_one`` batches run on their own, each refreshing the dates it
    touched; the history before them loads in one pass.
    """
    apply_job_settings(spark)
    wh = _stored_warehouse(spark, folder)
    raw = tables.hour_readings(spark, root)
    batches = load.batches_in_load_order(raw)
    last = [batch_id for batch_id, _ in batches[max(1, len(batches) - one_by_one):]]
    history.load_history(wh, raw.filter(~F.col("ingest_batch_id").isin(last)))
    load.replay(wh, raw)
    return wh.read("rollup").select(*VERSION_ROLLUP_COLUMNS, "ingest_batch_id")


def publish_warehouse_views(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Register the five views over the stored tables, save the two hourly ones as extracts,
    and report each view's rows and total delay."""
    wh = _warehouse_with_history(spark, root, folder)
    published = views.stored_views(wh.read("fact"), wh.read("rollup"), wh.read("dim_station"), dims.dim_date(spark),
                                   dims.dim_time_of_day(spark), dims.dim_district(spark), dims.dim_holiday(spark))
    totals = {name: "sum_delay_veh_hours" if name == "top_bottlenecks" else "total_delay_veh_hours" for name in published}
    return load.publish_views(spark, published, ("wait_by_freeway_hour", "day_vs_night"), f"{wh.folder}/extracts", totals)


def apply_fact_corrections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring corrected readings into the stored fact and rollup; returns the rows that changed."""
    return corrections.apply_corrections(_warehouse_with_history(spark, root, folder, with_metadata=False))


def withdraw_batch(spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None) -> DataFrame:
    """Take a batch (default: the latest) out of the stored tables; returns the station-hours it led."""
    wh = _warehouse_with_history(spark, root, folder, with_metadata=False)
    return history.withdraw_batch(wh, _batch_or_latest(spark, wh.read("raw"), batch_id))


def load_landed_files(spark: SparkSession, root: str, batch_id: str = "20260201_020000",
                      run_ts: dt.datetime = dt.datetime(2026, 2, 1, 2, 0, 0),
                      folder: str | None = None) -> DataFrame:
    """Load newly landed files into a warehouse that holds all readings; returns the rollup of
    the dates they added to."""
    apply_job_settings(spark)
    wh = _stored_warehouse(spark, folder)
    first = "full-load"
    raw = load.stage_raw(wh, tables.hour_readings(spark, root).withColumn("ingest_batch_id", F.lit(first)), one_batch=True)
    load.run_batch(wh, raw, first, dt.datetime(2026, 1, 15, 2, 0, 0))
    landing.load_new_files(wh, tables.landed_lines(spark, root), tables.landed_files(spark, root),
                           tables.load_log(spark, root), batch_id, run_ts)
    return wh.read("rollup").filter(F.col("ingest_batch_id") == batch_id).select(*VERSION_ROLLUP_COLUMNS, "ingest_batch_id")


def cluster_fact_storage(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store every table by day and district; returns fact rows and files per date and district."""
    apply_job_settings(spark)
    wh = _stored_warehouse(spark, folder)
    readings = tables.hour_readings(spark, root).withColumn("ingest_batch_id", F.lit("full-load"))
    raw = load.stage_raw(wh, readings, one_batch=True)
    load.run_batch(wh, raw, "full-load", dt.datetime(2026, 1, 15, 2, 0, 0))
    for table in ("raw", "staging", "fact", "rollup"):
        storage.cluster(wh, table)
    return storage.files_per_day_and_district(wh)


# --------------------------------------------------------------------------
# Patterns of stations


def congestion_episodes(spark: SparkSession, root: str, max_speed=patterns.CONGESTED_BELOW_MPH) -> DataFrame:
    """Unbroken runs of congested hours at mainline stations."""
    w = Warehouse(spark, root)
    return patterns.congestion_episodes(w.fact(), w.station_attributes(), max_speed)


def detector_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a station sent nothing, those that still last included."""
    return patterns.detector_outages(Warehouse(spark, root).raw())


def station_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly delay of every mainline station relative to its first full year."""
    w = Warehouse(spark, root)
    return patterns.station_delay_trend(w.rollup(), w.station_attributes())


def explain_total_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each load batch moved the yearly delay totals."""
    w = Warehouse(spark, root)
    return patterns.total_revisions(w.raw(), w.batch_order())


def fill_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Yearly delay per mainline station, measured and with missing hours filled."""
    w = Warehouse(spark, root)
    return patterns.filled_delay_totals(w.fact(), w.station_attributes())


def forecast_station_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Hourly speeds of the coming week per mainline station, and how well the last year is predicted."""
    w = Warehouse(spark, root)
    return forecast.forecast_station_speeds(w.fact(), w.station_attributes())


def freeway_jams(spark: SparkSession, root: str, max_speed=patterns.CONGESTED_BELOW_MPH,
                 max_gap=jams.MAX_GAP_MI) -> DataFrame:
    """Traffic jams: congested hours of neighbouring mainline stations joined into one row each."""
    w = Warehouse(spark, root)
    return jams.freeway_jams(w.fact(), w.station_attributes(), w.latest_snapshots(), max_speed, max_gap)


def rebuild_station_history(spark: SparkSession, root: str) -> DataFrame:
    """Station versions by the metadata's effective dates, with the traffic observed under each."""
    w = Warehouse(spark, root)
    versions = stored(configurations.station_configurations(w.snapshots(), w.station_attributes()), "station-versions")
    return configurations.traffic_by_configuration(versions, w.fact())
