"""Display labels and hour classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours 6 through 19 (inclusive) count as daylight in the fixed split.
DAYLIGHT_FIRST_HOUR = 6
DAYLIGHT_LAST_HOUR = 19


def freeway_label(freeway: Column, direction: Column) -> Column:
    """'SR-<freeway> <direction>'; every route gets the 'SR-' prefix."""
    return F.concat(F.lit("SR-"), freeway.cast("string"), F.lit(" "), direction)


def station_placeholder_name(station_id: Column) -> Column:
    return F.concat(F.lit("Station "), station_id.cast("string"))


def hour_label(hour: Column) -> Column:
    """Two-digit hour followed by ':00' ('07:00')."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def peak_period(hour: Column) -> Column:
    return (F.when(hour.between(6, 8), "AM_PEAK")
            .when(hour.between(9, 14), "MIDDAY")
            .when(hour.between(15, 18), "PM_PEAK")
            .when(hour.between(19, 21), "EVENING")
            .otherwise("OVERNIGHT"))


def is_daylight_hour(hour: Column) -> Column:
    return hour.between(DAYLIGHT_FIRST_HOUR, DAYLIGHT_LAST_HOUR)


def time_class(hour: Column) -> Column:
    """'DAYLIGHT' for the fixed daylight hours, else 'NIGHT'."""
    return F.when(is_daylight_hour(hour), "DAYLIGHT").otherwise("NIGHT")
