"""Generated dimensions: calendar, hour of day, districts and holidays.

All four have a size fixed by their parameters, so they are safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.functions import labels

# The twelve districts: number, name, region, head-office city.
DISTRICTS = [
    (1, "North Coast", "NorCal", "Eureka"),
    (2, "Northeast", "NorCal", "Redding"),
    (3, "Marysville/Sacramento", "NorCal", "Marysville"),
    (4, "Bay Area", "NorCal", "Oakland"),
    (5, "Central Coast", "Central", "San Luis Obispo"),
    (6, "Central Valley", "Central", "Fresno"),
    (7, "Los Angeles County", "SoCal", "Los Angeles"),
    (8, "Inland Empire", "SoCal", "San Bernardino"),
    (9, "Eastern Sierra", "Central", "Bishop"),
    (10, "San Joaquin Valley", "Central", "Stockton"),
    (11, "San Diego/Imperial", "SoCal", "San Diego"),
    (12, "Orange County", "SoCal", "Irvine"),
]

# Holiday rules: name, kind of rule, month, rule argument, type, travel-heavy.
# Kinds: 'fixed' (day of month), 'nth' (n-th weekday, argument (n, weekday)),
# 'last' (last weekday of the month), 'after' (the day after the named holiday).
HOLIDAY_RULES = [
    ("New Year's Day", "fixed", 1, 1, "FEDERAL", True),
    ("Martin Luther King Jr. Day", "nth", 1, (3, "Mon"), "FEDERAL", False),
    ("Presidents' Day", "nth", 2, (3, "Mon"), "FEDERAL", False),
    ("Cesar Chavez Day", "fixed", 3, 31, "STATE", False),
    ("Memorial Day", "last", 5, "Mon", "FEDERAL", True),
    ("Juneteenth", "fixed", 6, 19, "FEDERAL", False),
    ("Independence Day", "fixed", 7, 4, "FEDERAL", True),
    ("Labor Day", "nth", 9, (1, "Mon"), "FEDERAL", True),
    ("Columbus / Indigenous Peoples Day", "nth", 10, (2, "Mon"), "FEDERAL", False),
    ("Veterans Day", "fixed", 11, 11, "FEDERAL", False),
    ("Thanksgiving", "nth", 11, (4, "Thu"), "FEDERAL", True),
    ("Day After Thanksgiving", "after", 11, "Thanksgiving", "STATE", True),
    ("Christmas Day", "fixed", 12, 25, "FEDERAL", True),
]

HOLIDAY_YEARS = tuple(range(2022, 2027))

# Saturday holidays that still get an observed Friday: (name, year).
FRIDAY_OBSERVED = (("Veterans Day", 2023),)


def dim_date(spark: SparkSession, start: dt.date = cal.CALENDAR_START,
             end: dt.date = cal.CALENDAR_END, with_unknown: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end``, plus the unknown-date row."""
    n = cal.days_in_span(start, end)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n).select(d.alias("full_date"))
    out = days.select(
        cal.date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        cal.month_name(F.col("full_date")).alias("month_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        cal.day_of_week_sunday0(F.col("full_date")).alias("day_of_week"),
        cal.day_name(F.col("full_date")).alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        cal.is_weekend(F.col("full_date")).alias("is_weekend"),
    )
    if not with_unknown:
        return out
    unknown = spark.range(1).select(
        F.lit(cal.UNKNOWN_DATE_KEY).cast("bigint").alias("date_key"),
        F.lit(cal.UNKNOWN_DATE).alias("full_date"),
        F.lit(1900).alias("year"),
        F.lit(1).alias("quarter"),
        F.lit(1).alias("month"),
        F.lit("Unknown").alias("month_name"),
        F.lit(1).alias("day_of_month"),
        F.lit(1).alias("day_of_week"),
        F.lit("Unknown").alias("day_name"),
        F.lit(1).alias("week_of_year"),
        F.lit(False).alias("is_weekend"),
    )
    return out.unionByName(unknown)


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """Hours 0-23 with label, peak period, peak flag and fixed daylight flag."""
    h = F.col("id").cast("int")
    return spark.range(24).select(
        h.alias("hour_of_day"),
        labels.hour_label(h).alias("hour_label"),
        labels.peak_period(h).alias("peak_period"),
        labels.peak_period(h).isin("AM_PEAK", "PM_PEAK").alias("is_peak"),
        labels.is_daylight_hour(h).alias("is_daylight_approx"),
    )


def dim_district(spark: SparkSession) -> DataFrame:
    """The twelve districts with name, region and head-office city."""
    return spark.createDataFrame(
        DISTRICTS, "district bigint, district_name string, region string, hq_city string")


def _rule_date(year, kind, month, arg, resolved):
    first = F.make_date(year, F.lit(month), F.lit(1))
    if kind == "fixed":
        return F.make_date(year, F.lit(month), F.lit(arg))
    if kind == "nth":
        n, weekday = arg
        return F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (n - 1))
    if kind == "last":
        return F.next_day(F.date_sub(F.last_day(first), 7), arg)
    if kind == "after":
        return F.date_add(resolved[arg], 1)
    raise ValueError(kind)


def dim_holiday(spark: SparkSession, years=HOLIDAY_YEARS,
                friday_observed=FRIDAY_OBSERVED) -> DataFrame:
    """Holidays of ``years`` with observed days.

    A Sunday holiday adds an 'OBSERVED' row on the Monday. A Saturday holiday
    adds a Friday row only when listed in ``friday_observed``.
    """
    year = F.col("year")
    resolved, entries = {}, []
    for name, kind, month, arg, kind_type, heavy in HOLIDAY_RULES:
        d = _rule_date(year, kind, month, arg, resolved)
        resolved[name] = d
        entries.append(F.struct(d.alias("holiday_date"), F.lit(name).alias("holiday_name"),
                                F.lit(kind_type).alias("holiday_type"),
                                F.lit(heavy).alias("is_travel_heavy")))
    base = (spark.createDataFrame([(int(y),) for y in sorted(set(years))], "year int")
            .select(year, F.explode(F.array(*entries)).alias("h"))
            .select("year", "h.*"))
    dow = F.dayofweek("holiday_date")  # 1 = Sunday, 7 = Saturday
    friday_ok = F.lit(False)
    for name, y in friday_observed:
        friday_ok = friday_ok | ((F.col("holiday_name") == name) & (F.col("year") == y))
    observed_date = (F.when(dow == 1, F.date_add("holiday_date", 1))
                     .when((dow == 7) & friday_ok, F.date_sub("holiday_date", 1)))
    observed = (base.filter(observed_date.isNotNull())
                .select(observed_date.alias("holiday_date"),
                        F.concat(F.col("holiday_name"), F.lit(" (Observed)")).alias("holiday_name"),
                        F.lit("OBSERVED").alias("holiday_type"),
                        "is_travel_heavy"))
    return base.drop("year").unionByName(observed)
