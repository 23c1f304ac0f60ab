"""The five analytic views.

Each view aggregates first and joins the small generated dimensions after, on
the grouping keys, so the join touches one row per group rather than one per
reading. Generated dimensions have a fixed size and are broadcast.

* :func:`wait_by_freeway_hour`  hourly fact by date, route, district and hour
* :func:`holiday_vs_normal`     daily rollup by date, route and district, with holidays
* :func:`day_vs_night`          hourly fact by date, district and daylight/night
* :func:`top_bottlenecks`       mainline station-years ranked by total delay
* :func:`district_summary`      daily rollup by year, month and district
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.functions.labels import freeway_label, time_class
from roadpulse.functions.measures import exact_mean

VIEW_NAMES = ["wait_by_freeway_hour", "holiday_vs_normal", "day_vs_night",
              "top_bottlenecks", "district_summary"]


def _in_districts(df: DataFrame) -> DataFrame:
    return df.filter(F.col("district").between(1, 12))


def _mean_double(c: str):
    return exact_mean(F.col(c)).cast("double")


def day_vs_night(fact: DataFrame, dim_date: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Daylight against night by date and district: means, totals and hourly rows."""
    agg = (_in_districts(fact)
           .withColumn("time_class", time_class(F.col("hour_of_day")))
           .groupBy("date_key", "district", "time_class")
           .agg(_mean_double("avg_speed_mph").alias("avg_speed_mph"),
                _mean_double("delay_min_per_veh").alias("avg_delay_min_per_veh"),
                F.sum("delay_veh_hours").alias("total_delay_veh_hours"),
                F.sum("total_flow_veh").alias("total_flow_veh"),
                F.count(F.lit(1)).alias("hourly_rows")))
    dates = F.broadcast(dim_date.select("date_key", "full_date", "year", "month", "day_name",
                                        "is_weekend"))
    districts = F.broadcast(dim_district.select(F.col("district").cast("int").alias("district"),
                                                "district_name", "region"))
    return (agg.join(dates, "date_key").join(districts, "district")
            .select("full_date", "year", "month", "day_name", "is_weekend", "district",
                    "district_name", "region", "time_class", "avg_speed_mph",
                    "avg_delay_min_per_veh", "total_delay_veh_hours", "total_flow_veh",
                    "hourly_rows"))


def wait_by_freeway_hour(fact: DataFrame, dim_date: DataFrame, dim_district: DataFrame,
                         dim_time_of_day: DataFrame) -> DataFrame:
    """Speed, delay and flow by date, route and direction, district and hour."""
    agg = (_in_districts(fact)
           .groupBy("date_key", "freeway", "direction_of_travel", "district", "hour_of_day")
           .agg(_mean_double("avg_speed_mph").alias("avg_speed_mph"),
                _mean_double("delay_min_per_veh").alias("avg_delay_min_per_veh"),
                F.sum("delay_veh_hours").alias("total_delay_veh_hours"),
                F.sum("total_flow_veh").alias("total_flow_veh")))
    dates = F.broadcast(dim_date.select("date_key", "full_date", "year", "month", "day_name",
                                        "is_weekend"))
    districts = F.broadcast(dim_district.select(F.col("district").cast("int").alias("district"),
                                                "district_name", "region"))
    hours = F.broadcast(dim_time_of_day)
    return (agg.join(dates, "date_key").join(districts, "district").join(hours, "hour_of_day")
            .select("date_key", "full_date", "year", "month", "day_name", "is_weekend",
                    freeway_label(F.col("freeway"), F.col("direction_of_travel")).alias("freeway_label"),
                    F.col("freeway").alias("freeway_number"), "direction_of_travel",
                    "district", "district_name", "region", "hour_of_day", "hour_label",
                    "peak_period", "is_peak", "is_daylight_approx", "avg_speed_mph",
                    "avg_delay_min_per_veh", "total_delay_veh_hours", "total_flow_veh"))


def holiday_vs_normal(rollup: DataFrame, dim_date: DataFrame, dim_district: DataFrame,
                      dim_holiday: DataFrame) -> DataFrame:
    """Holiday against ordinary days by date, route and district, from the daily rollup."""
    agg = (_in_districts(rollup)
           .groupBy("date_key", "freeway", "direction_of_travel", "district")
           .agg(_mean_double("avg_speed_mph").alias("avg_speed_mph"),
                _mean_double("peak_hour_speed_mph").alias("avg_peak_hour_speed_mph"),
                F.sum("total_delay_veh_hours").alias("total_delay_veh_hours"),
                F.sum("total_flow_veh").alias("total_flow_veh")))
    dates = F.broadcast(dim_date.select("date_key", "full_date", "year", "month_name", "day_name"))
    districts = F.broadcast(dim_district.select(F.col("district").cast("int").alias("district"),
                                                "district_name", "region"))
    holidays = F.broadcast(dim_holiday.select(F.col("holiday_date").alias("full_date"),
                                              F.col("holiday_name").alias("_hname"),
                                              F.col("is_travel_heavy").alias("_heavy")))
    joined = (agg.join(dates, "date_key").join(districts, "district")
              .join(holidays, "full_date", "left"))
    return joined.select(
        "full_date", "year", "month_name", "day_name",
        freeway_label(F.col("freeway"), F.col("direction_of_travel")).alias("freeway_label"),
        "district_name", "region",
        F.when(F.col("_hname").isNotNull(), "HOLIDAY").otherwise("NON_HOLIDAY").alias("day_class"),
        F.coalesce(F.col("_hname"), F.lit("")).alias("holiday_name"),
        F.coalesce(F.col("_heavy"), F.lit(False)).alias("is_travel_heavy"),
        "avg_speed_mph", "avg_peak_hour_speed_mph", "total_delay_veh_hours", "total_flow_veh")


def bottleneck_order():
    """Total delay descending (nulls last), then station and year ascending."""
    return [F.col("sum_delay_veh_hours").desc_nulls_last(), F.col("station_id").asc(),
            F.col("year").asc()]


def top_bottlenecks(rollup: DataFrame, stations: DataFrame, dim_district: DataFrame,
                    min_days: int = 10) -> DataFrame:
    """Current mainline station-years with at least ``min_days`` days of delay, ranked.

    ``stations`` has one row per station with ``freeway``, ``direction_of_travel``,
    ``station_type``, ``station_name``, ``lane_count``, ``latitude``, ``longitude``.
    """
    mainline = stations.filter(F.col("station_type") == "ML").select(
        "station_id", "station_name", "freeway", "direction_of_travel", "station_type",
        "lane_count", "latitude", "longitude")
    days = (_in_districts(rollup)
            .filter(F.col("total_delay_veh_hours").isNotNull())
            .join(mainline.select("station_id"), "station_id", "left_semi")
            .withColumn("year", cal.year_of_key(F.col("date_key")))
            .groupBy("station_id", "district", "year")
            .agg(F.count(F.lit(1)).alias("days_observed"),
                 _mean_double("avg_speed_mph").alias("avg_speed_mph"),
                 _mean_double("peak_hour_speed_mph").alias("avg_peak_hour_speed_mph"),
                 _mean_double("total_delay_veh_hours").alias("avg_daily_delay_veh_hours"),
                 F.sum("total_delay_veh_hours").alias("sum_delay_veh_hours"),
                 F.sum("total_flow_veh").alias("sum_total_flow_veh"))
            .filter(F.col("days_observed") >= min_days))
    districts = F.broadcast(dim_district.select(F.col("district").cast("int").alias("district"),
                                                "district_name", "region"))
    return (days.join(districts, "district").join(mainline, "station_id")
            .select("station_id", "station_name", "freeway", "direction_of_travel",
                    "station_type", "lane_count", "latitude", "longitude", "district_name",
                    "region", "year", "days_observed", "avg_speed_mph",
                    "avg_peak_hour_speed_mph", "avg_daily_delay_veh_hours",
                    "sum_delay_veh_hours", "sum_total_flow_veh")
            .orderBy(*bottleneck_order()))


def district_summary(rollup: DataFrame, dim_date: DataFrame, dim_district: DataFrame,
                     station_key: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Districts by year and month: stations and days observed, speed, delay, flow, distance.

    ``station_key`` says what counts as one station (a station, or each of its versions).
    """
    dates = F.broadcast(dim_date.select("date_key", "year", "month", "month_name"))
    agg = (_in_districts(rollup).join(dates, "date_key")
           .groupBy("year", "month", "month_name", "district")
           .agg(F.countDistinct(*station_key).alias("stations_observed"),
                F.countDistinct("date_key").alias("days_observed"),
                _mean_double("avg_speed_mph").alias("avg_speed_mph"),
                F.sum("total_delay_veh_hours").alias("total_delay_veh_hours"),
                F.sum("total_flow_veh").alias("total_flow_veh"),
                F.sum("total_vmt").alias("total_vmt")))
    districts = F.broadcast(dim_district.select(F.col("district").cast("int").alias("district"),
                                                "district_name", "region"))
    return (agg.join(districts, "district")
            .select("year", "month", "month_name", "district", "district_name", "region",
                    "stations_observed", "days_observed", "avg_speed_mph",
                    "total_delay_veh_hours", "total_flow_veh", "total_vmt"))


def station_listing(attrs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Current stations: tracked attributes from readings plus enriched metadata."""
    meta = enriched.select("station_id", "station_name", "lane_count", "latitude", "longitude")
    return (attrs.select("station_id", "freeway", "direction_of_travel", "district",
                         F.col("lane_type").alias("station_type"))
            .join(meta, "station_id", "left"))


def season_aware_day_vs_night(fact: DataFrame, places: DataFrame, dim_date: DataFrame,
                              dim_district: DataFrame) -> DataFrame:
    """Daylight against night by date and district, split at each date's sunrise and sunset.

    ``places`` gives one ``latitude``/``longitude`` per district. Sun times are
    computed once per (date, district) pair, a set bounded by the calendar
    times twelve districts, and broadcast back to the readings. An hour counts
    as daylight when its midpoint falls between sunrise and sunset; outside the
    calendar, or without coordinates, the fixed daylight hours apply.
    """
    from roadpulse.functions import solar
    facts = _in_districts(fact)
    pairs = (facts.select("date_key", "district").distinct()
             .join(F.broadcast(places), "district", "left")
             .join(F.broadcast(dim_date.select("date_key", "full_date")), "date_key"))
    real = (F.col("date_key") != cal.UNKNOWN_DATE_KEY) & F.col("latitude").isNotNull()
    d, lat, lon = F.col("full_date"), F.col("latitude"), F.col("longitude")
    sun = pairs.select("date_key", "district",
                       F.when(real, solar.sunrise(d, lat, lon)).alias("sunrise"),
                       F.when(real, solar.sunset(d, lat, lon)).alias("sunset"))
    midpoint = F.col("sample_datetime") + F.expr("INTERVAL 30 MINUTES")
    by_sun = (midpoint >= F.col("sunrise")) & (midpoint < F.col("sunset"))
    tc = F.when(F.col("sunrise").isNull(), time_class(F.col("hour_of_day"))).otherwise(
        F.when(by_sun, "DAYLIGHT").otherwise("NIGHT"))
    agg = (facts.join(F.broadcast(sun), ["date_key", "district"])
           .withColumn("time_class", tc)
           .groupBy("date_key", "district", "time_class")
           .agg(F.min("sunrise").alias("sunrise"), F.min("sunset").alias("sunset"),
                _mean_double("avg_speed_mph").alias("avg_speed_mph"),
                _mean_double("delay_min_per_veh").alias("avg_delay_min_per_veh"),
                F.sum("delay_veh_hours").alias("total_delay_veh_hours"),
                F.sum("total_flow_veh").alias("total_flow_veh"),
                F.count(F.lit(1)).alias("hourly_rows")))
    dates = F.broadcast(dim_date.select("date_key", "full_date", "year", "month", "day_name"))
    districts = F.broadcast(dim_district.select(F.col("district").cast("int").alias("district"),
                                                "district_name", "region"))
    return (agg.join(dates, "date_key").join(districts, "district")
            .select("full_date", "year", "month", "day_name", "district", "district_name",
                    "region", "time_class", "sunrise", "sunset", "avg_speed_mph",
                    "avg_delay_min_per_veh", "total_delay_veh_hours", "total_flow_veh",
                    "hourly_rows"))


def district_places(snapshot: DataFrame) -> DataFrame:
    """Mean station coordinates per district 1-12, from latest snapshots (at most 12 rows)."""
    return (snapshot.filter(F.col("district").between(1, 12) & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
            .groupBy("district")
            .agg(F.avg(F.col("latitude").cast("double")).alias("latitude"),
                 F.avg(F.col("longitude").cast("double")).alias("longitude")))


def peak_period_delay(fact: DataFrame, dim_time_of_day: DataFrame,
                      dim_district: DataFrame) -> DataFrame:
    """Delay and mean speed by district, year, month and peak period of the hour."""
    periods = F.broadcast(dim_time_of_day.select("hour_of_day", "peak_period"))
    agg = (_in_districts(fact).join(periods, "hour_of_day")
           .groupBy(cal.year_of_key(F.col("date_key")).alias("year"),
                    cal.month_of_key(F.col("date_key")).alias("month"), "district", "peak_period")
           .agg(_mean_double("avg_speed_mph").alias("avg_speed_mph"),
                F.sum("delay_veh_hours").alias("total_delay_veh_hours"),
                F.count(F.lit(1)).alias("hourly_rows")))
    districts = F.broadcast(dim_district.select(F.col("district").cast("int").alias("district"),
                                                "district_name", "region"))
    return agg.join(districts, "district").select(
        "year", "month", "district", "district_name", "region", "peak_period",
        "avg_speed_mph", "total_delay_veh_hours", "hourly_rows")


def stored_views(fact: DataFrame, rollup: DataFrame, stations: DataFrame, dim_date: DataFrame,
                 dim_time_of_day: DataFrame, dim_district: DataFrame,
                 dim_holiday: DataFrame) -> dict[str, DataFrame]:
    """The five views over a stored fact, its rollup by station version, and the station dimension.

    Bottlenecks are those of current versions; days under closed versions drop out.
    """
    current = stations.filter("is_current")
    of_current = rollup.join(current.select("station_id", F.col("effective_from").alias("version_from")),
                             ["station_id", "version_from"], "left_semi")
    return {
        "wait_by_freeway_hour": wait_by_freeway_hour(fact, dim_date, dim_district, dim_time_of_day),
        "holiday_vs_normal": holiday_vs_normal(rollup, dim_date, dim_district, dim_holiday),
        "day_vs_night": day_vs_night(fact, dim_date, dim_district),
        "top_bottlenecks": top_bottlenecks(of_current, current, dim_district),
        "district_summary": district_summary(rollup, dim_date, dim_district, ("station_id", "version_from")),
    }
