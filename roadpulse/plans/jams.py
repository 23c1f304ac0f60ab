"""Traffic jams: slow hours of neighbouring stations joined along the road and over time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.components import connected_components
from roadpulse.plans.patterns import CONGESTED_BELOW_MPH, DELAY_TOTAL, full_hour, mainline
from roadpulse.session import stored

MAX_GAP_MI = Decimal("10")
# A station's episodes are numbered by hours since 1970; this many fit beside a station id.
HOURS = 1 << 20


def station_hours(fact: DataFrame, attributes: DataFrame, max_speed: Decimal) -> DataFrame:
    """Mainline station-hours of known speed: ``congested`` or free, with the delay of slow rows."""
    known = mainline(fact, attributes).where("avg_speed_mph > 0")
    slow = F.col("avg_speed_mph") < F.lit(max_speed)
    return known.groupBy("station_id", full_hour().alias("hour")).agg(
        F.max(slow).alias("congested"), F.sum(F.when(slow, F.col("delay_veh_hours"))).alias("delay"))


def _with_episode(hours: DataFrame) -> DataFrame:
    """Congested hours with the number of their unbroken run at the station."""
    since = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour"))
    number = F.row_number().over(Window.partitionBy("station_id", "congested").orderBy("hour"))
    return hours.withColumn("episode", F.when(F.col("congested"), F.col("station_id") * HOURS + since - number))


def _links_along_road(hours: DataFrame, max_gap: Decimal) -> DataFrame:
    """Episodes (left, right) of neighbouring stations congested in the same hour.

    Linking each congested station to the one before it on the road is enough:
    whatever links two stations also links those between them. A window holds
    one hour of one road, however long the history.
    """
    road = Window.partitionBy("freeway", "direction_of_travel", "hour").orderBy("position")
    before = F.last(F.when(F.col("congested"), F.struct("position", "episode")), ignorenulls=True).over(
        road.rowsBetween(Window.unboundedPreceding, -1))
    free = F.max(F.when(~F.col("congested"), F.col("position"))).over(road.rangeBetween(Window.unboundedPreceding, -1))
    placed = hours.where("freeway is not null and direction_of_travel is not null and abs_pm is not null").withColumn(
        "position", (F.col("abs_pm") * 1000).cast("bigint"))
    near = F.col("position") - F.col("before.position") <= F.lit(int(max_gap * 1000))
    return placed.withColumns({"before": before, "free": free}).where("congested").where(
        near & (F.col("free").isNull() | (F.col("free") <= F.col("before.position")))).select(
        F.col("episode").alias("left"), F.col("before.episode").alias("right")).distinct()


def freeway_jams(fact: DataFrame, attributes: DataFrame, snapshots: DataFrame,
                 max_speed: Decimal = CONGESTED_BELOW_MPH, max_gap: Decimal = MAX_GAP_MI) -> DataFrame:
    """One row per jam: when it began and ended, how far it reached and what delay it cost.

    Congested hours belong together if they follow each other at one station, or
    if two stations of one road are congested in the same hour, at most
    ``max_gap`` miles apart and with no free-flowing station between them.
    Stations of unknown road or position form jams of their own. ``snapshots``
    holds the latest snapshot of each station.
    """
    places = attributes.select("station_id", "freeway", "direction_of_travel").join(
        snapshots.select("station_id", "abs_pm"), "station_id", "left")
    hours = stored(_with_episode(station_hours(fact, attributes, max_speed)).join(
        places, "station_id"), "jam-hours")
    parts = connected_components(_links_along_road(hours, max_gap), "jam-links")
    jam = F.coalesce("component", "episode")
    jams = hours.where("congested").join(parts.withColumnRenamed("node", "episode"), "episode", "left").groupBy(
        jam.alias("jam")).agg(
        F.min(F.struct("hour", "station_id")).alias("first"), F.max("hour").alias("jam_end"),
        F.max("freeway").alias("freeway"), F.max("direction_of_travel").alias("direction_of_travel"),
        F.countDistinct("station_id").alias("stations"), F.count(F.lit(1)).alias("station_hours"),
        (F.max("abs_pm") - F.min("abs_pm")).cast("decimal(9,3)").alias("reach_mi"),
        F.sum("delay").cast(DELAY_TOTAL).alias("total_delay_veh_hours"))
    return jams.select(F.col("first.hour").alias("jam_start"), F.col("first.station_id").alias("first_station"), "jam_end",
                       "freeway", "direction_of_travel", "stations", "station_hours", "reach_mi", "total_delay_veh_hours")
