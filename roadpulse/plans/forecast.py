"""Usual speeds of stations by weekday kind and hour, and forecasts from them.

A station's usual speed in an hour is its mean there, drawn towards what the whole
network does in that hour, scaled to the station's general level. So an hour
that a station reported once or never still gets a sensible speed, and a rush
hour is told from a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.measures import FREE_FLOW_MPH
from roadpulse.plans.patterns import mainline
from roadpulse.session import stored

HELD_OUT_DAYS = 365
FORECAST_HOURS = 168
# The network's speed weighs as much as this many hours of the station's own.
PRIOR_HOURS = 2.0
CELL = ["weekend", "hour_of_day"]


def _cell(time: str) -> dict[str, Column]:
    return {"weekend": F.weekday(time) >= 5, "hour_of_day": F.hour(time)}


def usual_speeds(known: DataFrame, stations: DataFrame) -> DataFrame:
    """(station_id, weekend, hour_of_day, predicted_speed_mph) for all 48 cells of every station.

    ``known`` holds station_id, sample_datetime and avg_speed_mph above 0. A station without
    rows there gets the network's speeds; without any rows at all, everything is free flow.
    """
    sums = known.withColumns(_cell("sample_datetime")).groupBy("station_id", *CELL).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("avg_speed_mph").alias("speeds"))
    network = sums.groupBy(*CELL).agg((F.sum("speeds").cast("double") / F.sum("hours")).alias("network"))
    mean = sums.agg(F.sum("speeds").cast("double") / F.sum("hours"))
    # How fast the station is next to the network in the same hours; a ratio keeps every speed above 0.
    level = sums.join(F.broadcast(network), CELL).groupBy("station_id").agg(  # network: 48 rows at most
        (F.sum("speeds").cast("double") / F.sum(F.col("hours") * F.col("network"))).alias("level"))
    hours = stations.select("station_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("weekend")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    prior = F.coalesce("level", F.lit(1.0)) * F.coalesce("network", mean.scalar(), F.lit(float(FREE_FLOW_MPH)))
    own, count = F.coalesce(F.col("speeds").cast("double"), F.lit(0.0)), F.coalesce("hours", F.lit(0))
    return hours.join(F.broadcast(network), CELL, "left").join(level, "station_id", "left").join(
        sums, ["station_id", *CELL], "left").select(
        "station_id", *CELL, ((own + PRIOR_HOURS * prior) / (count + PRIOR_HOURS)).alias("predicted_speed_mph"))


def forecast_station_speeds(fact: DataFrame, attributes: DataFrame) -> DataFrame:
    """Speeds of the coming week per mainline station, and a test on the last year.

    Rows of kind ``test`` set every reading of the last ``HELD_OUT_DAYS`` days beside what
    the readings before them predict; rows of kind ``forecast`` use all readings. Speeds of
    zero or none are unknown, and so are times outside the calendar.
    """
    known = stored(mainline(fact, attributes).where("avg_speed_mph > 0").select(
        "station_id", "sample_datetime", "avg_speed_mph"), "known-speeds")
    latest = known.agg(F.max("sample_datetime")).scalar()
    held_out = F.col("sample_datetime") > latest - F.expr(f"INTERVAL {HELD_OUT_DAYS} DAYS")
    stations = known.select("station_id").distinct()
    tested = known.where(held_out).select(
        "station_id", "sample_datetime", F.lit("test").alias("kind"), F.col("avg_speed_mph").alias("actual_speed_mph"))
    hour = F.date_trunc("hour", latest).cast("timestamp_ntz")
    coming = stations.select("station_id", F.explode(F.sequence(
        hour + F.expr("INTERVAL 1 HOUR"), hour + F.expr(f"INTERVAL {FORECAST_HOURS} HOURS"),
        F.expr("INTERVAL 1 HOUR"))).alias("sample_datetime"), F.lit("forecast").alias("kind"),
        F.lit(None).cast("decimal(6,2)").alias("actual_speed_mph"))

    def predicted(rows: DataFrame, learned: DataFrame) -> DataFrame:
        return rows.withColumns(_cell("sample_datetime")).join(
            usual_speeds(learned, stations), ["station_id", *CELL]).drop(*CELL)

    return predicted(tested, known.where(~held_out)).unionByName(predicted(coming, known))
