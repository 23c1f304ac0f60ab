"""Station versions by the metadata's effective dates, and the traffic under each.

The stored station dimension dates its versions by load run. Here they follow the
dates on which the metadata says that a station was reconfigured, so that traffic
before and after can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.operators.dedupe import top_per_key
from roadpulse.plans.patterns import DELAY_TOTAL

CONFIGURATION = ["freeway", "direction_of_travel", "station_type", "lane_count", "latitude", "longitude"]


def station_configurations(snapshots: DataFrame, attributes: DataFrame) -> DataFrame:
    """Versions (valid_from, valid_to) of every station in ``attributes``.

    A version is a longest run of equal snapshots; the next one's first date ends
    it. A station without snapshots has one version without dates, described by
    its readings.
    """
    dated = top_per_key(snapshots, ["station_id", "meta_effective_date"], ["ingest_ts", "file_name"],
                        ["station_id", "meta_effective_date", *CONFIGURATION])
    by_date = Window.partitionBy("station_id").orderBy("meta_effective_date")
    now = F.struct(*CONFIGURATION)
    first = dated.withColumns({"now": now, "before": F.lag(now).over(by_date)}).where(~F.expr("now <=> before"))
    versions = first.select("station_id", F.col("meta_effective_date").alias("valid_from"),
                            F.lead("meta_effective_date").over(by_date).alias("valid_to"), "now")
    known = attributes.select("station_id", F.struct(
        "freeway", "direction_of_travel", F.col("lane_type").alias("station_type"), F.lit(None).cast("int").alias("lane_count"),
        *[F.lit(None).cast("decimal(9,6)").alias(c) for c in ("latitude", "longitude")]).alias("by_readings"))
    described = F.when(F.col("valid_from").isNull(), F.col("by_readings")).otherwise(F.col("now"))
    return known.join(versions, "station_id", "left").withColumn("described", described).select(
        "station_id", "valid_from", "valid_to", "described.*")


def traffic_by_configuration(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Every version with the hours observed under it; the first also covers earlier hours.

    The fact is summed by station and day before it meets the versions, so a
    station brings a few thousand rows to the join however many hours it has.
    """
    daily = fact.where(F.col("date_key") != cal.UNKNOWN_DATE_KEY).groupBy(
        "station_id", F.to_date("sample_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("avg_speed_mph").alias("speed"), F.count("avg_speed_mph").alias("speeds"),
        F.sum("total_flow_veh").alias("flow"), F.sum("delay_veh_hours").alias("delay"))
    is_first = F.row_number().over(Window.partitionBy("station_id").orderBy("valid_from")) == 1
    begun = versions.withColumn("is_first", is_first).alias("v")
    d = daily.alias("d")
    within = (F.col("v.is_first") | (F.col("d.day") >= F.col("v.valid_from"))) & (
        F.col("v.valid_to").isNull() | (F.col("d.day") < F.col("v.valid_to")))
    tied = begun.join(d, (F.col("v.station_id") == F.col("d.station_id")) & within, "left").drop(F.col("d.station_id"))
    return tied.groupBy("station_id", "valid_from", "valid_to", *CONFIGURATION).agg(
        F.coalesce(F.sum("hours"), F.lit(0)).cast("bigint").alias("hours"),
        F.try_divide(F.sum("speed").cast("double"), F.sum("speeds").cast("double")).alias("avg_speed_mph"),
        F.sum("flow").cast("decimal(20,2)").alias("total_flow_veh"), F.sum("delay").cast(DELAY_TOTAL).alias("total_delay_veh_hours"))
