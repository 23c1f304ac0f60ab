"""Patterns in a station's hours: congestion, silence, growth and revisions.

Hours are counted by wall clock, 24 on every day. Runs of hours are found with
windows over a station's distinct hours, of which there are at most some 140,000
however often a detector repeats itself.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.functions.measures import with_measures
from roadpulse.operators.dedupe import LOAD_ORDER, top_per_key

CONGESTED_BELOW_MPH = Decimal("45.00")
DELAY_TOTAL = "decimal(22,3)"


def full_hour(column: str = "sample_datetime"):
    return F.date_trunc("hour", column).cast("timestamp_ntz")


def mainline(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rows with a known date of stations that are on the mainline now."""
    return rows.filter(F.col("date_key") != cal.UNKNOWN_DATE_KEY).join(
        attributes.filter(F.col("lane_type") == "ML").select("station_id"), "station_id", "left_semi")


def congestion_episodes(fact: DataFrame, attributes: DataFrame, max_speed: Decimal = CONGESTED_BELOW_MPH) -> DataFrame:
    """Unbroken runs of congested hours of mainline stations, with the delay they cost.

    A speed of zero or none means unknown and ends a run, as a faster hour does.
    """
    slow = mainline(fact, attributes).filter((F.col("avg_speed_mph") > 0) & (F.col("avg_speed_mph") < F.lit(max_speed)))
    hours = slow.groupBy("station_id", full_hour().alias("hour")).agg(
        F.min("avg_speed_mph").alias("speed"), F.sum("delay_veh_hours").alias("delay"))
    # Consecutive hours less their number in the station's list give the same time.
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("hour"))
    run = hours.withColumn("number", number).withColumn("run", F.expr("hour - make_dt_interval(0, number)"))
    return run.groupBy("station_id", "run").agg(
        F.min("hour").alias("episode_start"), F.max("hour").alias("episode_end"), F.count(F.lit(1)).alias("hours"),
        F.min("speed").alias("min_speed_mph"), F.sum("delay").cast(DELAY_TOTAL).alias("total_delay_veh_hours")).drop("run")


def detector_outages(raw: DataFrame) -> DataFrame:
    """Periods in which a station sent nothing, up to the latest hour that any station reported."""
    day = F.to_date("sample_datetime")
    sent = raw.filter(day.between(F.lit(cal.CALENDAR_START), F.lit(cal.CALENDAR_END)))
    hours = sent.select("station_id", full_hour().alias("hour")).distinct()
    latest = sent.agg(F.max(full_hour())).scalar()
    following = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    gaps = hours.select("station_id", "hour", following.alias("following")).withColumn(
        "until", F.coalesce("following", latest + F.expr("INTERVAL 1 HOUR")))
    missing = F.timestamp_diff("HOUR", F.col("hour"), F.col("until")) - 1
    return gaps.withColumn("missing_hours", missing).filter("missing_hours > 0").select(
        "station_id", F.expr("hour + INTERVAL 1 HOUR").alias("outage_start"),
        F.expr("until - INTERVAL 1 HOUR").alias("outage_end"), "missing_hours", F.col("following").isNull().alias("ongoing"))


def station_delay_trend(rollup: DataFrame, attributes: DataFrame) -> DataFrame:
    """Yearly delay of mainline stations relative to their own first full year with a total."""
    daily = mainline(rollup, attributes)
    years = daily.groupBy("station_id", cal.year_of_key(F.col("date_key")).alias("year")).agg(
        F.countDistinct("date_key").alias("days_observed"), F.sum("total_delay_veh_hours").alias("total_delay_veh_hours"),
        F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    station = Window.partitionBy("station_id")
    full = ((F.min("first").over(station) <= F.col("year") * 10000 + 101)
            & (F.max("last").over(station) >= F.col("year") * 10000 + 1231) & F.col("total_delay_veh_hours").isNotNull())
    base = years.withColumn("full", F.when(full, F.struct("year", "total_delay_veh_hours"))).withColumn(
        "base", F.min("full").over(station))
    ratio = F.try_divide(F.col("total_delay_veh_hours").cast("double"), F.col("base.total_delay_veh_hours").cast("double"))
    return base.select("station_id", "year", "days_observed", "total_delay_veh_hours",
                       F.col("base.year").alias("baseline_year"), ratio.alias("delay_ratio"))


def total_revisions(raw: DataFrame, batch_order: DataFrame) -> DataFrame:
    """How every batch moved the yearly delay totals: by new hours, and by revising known ones."""
    hour = ["station_id", "sample_datetime"]
    copies = with_measures(top_per_key(raw, [*hour, "ingest_batch_id"], LOAD_ORDER, raw.columns)).select(
        *hour, "ingest_batch_id", F.coalesce("delay_veh_hours", F.lit(0)).alias("delay"))
    order = F.broadcast(batch_order)  # one row per load run
    before = F.lag("delay").over(Window.partitionBy(*hour).orderBy("batch_ts", "ingest_batch_id"))
    moved = copies.join(order, "ingest_batch_id").withColumn("before", before)
    new, revised = F.col("before").isNull(), F.col("before") != F.col("delay")
    total = lambda of, value: F.coalesce(F.sum(F.when(of, value)), F.lit(0)).cast(DELAY_TOTAL)
    by_batch = moved.groupBy("ingest_batch_id", "batch_ts", F.year("sample_datetime").alias("year")).agg(
        F.count_if(new).alias("new_hours"), total(new, F.col("delay")).alias("added_delay"),
        F.count_if(revised).alias("revised_hours"), total(revised, F.col("delay") - F.col("before")).alias("revised_delay"))
    so_far = Window.partitionBy("year").orderBy("batch_ts", "ingest_batch_id")
    held = F.sum(F.col("added_delay") + F.col("revised_delay")).over(so_far).cast(DELAY_TOTAL)
    return by_batch.withColumn("total_delay", held).drop("batch_ts")


def filled_delay_totals(fact: DataFrame, attributes: DataFrame) -> DataFrame:
    """Yearly delay of mainline stations, with missing hours filled by their usual delay.

    The usual delay is the station's mean over known hours of the same year, hour
    of day and day kind (weekend or not). Without any, an hour stays unfilled.
    """
    hours = mainline(fact, attributes).groupBy("station_id", full_hour().alias("hour")).agg(
        F.sum("delay_veh_hours").alias("delay"))
    kind = [F.year("hour").alias("year"), F.hour("hour").alias("hour_of_day"), (F.weekday("hour") >= 5).alias("weekend")]
    known = hours.groupBy("station_id", *kind).agg(F.count("delay").alias("known"), F.sum("delay").alias("delay"))
    spans = hours.groupBy("station_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    every = spans.select("station_id", F.explode(F.expr("sequence(first, last, INTERVAL 1 HOUR)")).alias("hour"))
    cells = every.groupBy("station_id", *kind).agg(F.count(F.lit(1)).alias("hours")).join(
        known, ["station_id", "year", "hour_of_day", "weekend"], "left")
    usable = F.coalesce(F.col("known"), F.lit(0)) > 0
    filled = F.when(usable, F.col("hours") - F.col("known")).otherwise(0)
    mean = F.when(usable, F.col("delay").cast("double") / F.col("known"))
    return cells.withColumns({"filled": filled, "added": filled * mean}).groupBy("station_id", "year").agg(
        F.sum("hours").alias("span_hours"), F.coalesce(F.sum("known"), F.lit(0)).alias("known_hours"),
        F.sum("filled").cast("bigint").alias("filled_hours"), F.sum("delay").cast(DELAY_TOTAL).alias("measured_delay"),
        (F.sum("delay").cast("double") + F.sum("added")).alias("complete_delay"))
