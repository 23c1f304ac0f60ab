"""Traffic measures derived from one hourly reading.

With ``v`` the mean speed (mph), ``L`` the station length (miles, 0.5 when
missing) and ``q`` the hourly flow (vehicles, 0 when missing), against a
free-flow speed of 65 mph:

* delay per vehicle (minutes)   ``max(60 L (F - v) / (F v), 0)``
* delay (vehicle-hours)         ``max(L q (F - v) / (F v), 0)``
* vehicle-miles travelled       ``L q``
* vehicle-hours travelled       ``L q / v``

Speed-based measures are null when the speed is null or zero. Every measure
is one exact decimal division rounded half-up once, so the per-vehicle delay
is never re-derived from its rounded value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FREE_FLOW_MPH = Decimal("65")
DEFAULT_LENGTH_MI = Decimal("0.500")


def clamp_non_negative(x: Column) -> Column:
    """``max(x, 0)`` that keeps null as null (``greatest`` would skip it)."""
    return F.when(x < 0, F.lit(0)).otherwise(x)


def _speed(v: Column) -> Column:
    return F.when(v != 0, v)


def _length(length: Column, default: Decimal) -> Column:
    return F.coalesce(length, F.lit(default).cast("decimal(6,3)"))


def _flow(q: Column) -> Column:
    return F.coalesce(q, F.lit(0).cast("decimal(10,2)"))


def delay_min_per_veh(v: Column, length: Column, free_flow: Decimal = FREE_FLOW_MPH,
                      default_length: Decimal = DEFAULT_LENGTH_MI) -> Column:
    ff = F.lit(free_flow)
    s = _speed(v)
    raw = (ff - s) * _length(length, default_length) * F.lit(60) / (ff * s)
    return clamp_non_negative(raw).cast("decimal(8,3)")


def delay_veh_hours(v: Column, length: Column, q: Column, free_flow: Decimal = FREE_FLOW_MPH,
                    default_length: Decimal = DEFAULT_LENGTH_MI) -> Column:
    ff = F.lit(free_flow)
    s = _speed(v)
    raw = (ff - s) * _length(length, default_length) * _flow(q) / (ff * s)
    return clamp_non_negative(raw).cast("decimal(12,3)")


def vmt(length: Column, q: Column, default_length: Decimal = DEFAULT_LENGTH_MI) -> Column:
    return (_flow(q) * _length(length, default_length)).cast("decimal(14,3)")


def vht(v: Column, length: Column, q: Column,
        default_length: Decimal = DEFAULT_LENGTH_MI) -> Column:
    return (_flow(q) * _length(length, default_length) / _speed(v)).cast("decimal(14,3)")


def with_measures(df, free_flow: Decimal = FREE_FLOW_MPH,
                  default_length: Decimal = DEFAULT_LENGTH_MI):
    """Add the four measures from ``avg_speed_mph``, ``station_length_mi`` and ``total_flow_veh``."""
    v, length, q = F.col("avg_speed_mph"), F.col("station_length_mi"), F.col("total_flow_veh")
    return df.select(
        "*",
        delay_min_per_veh(v, length, free_flow, default_length).alias("delay_min_per_veh"),
        delay_veh_hours(v, length, q, free_flow, default_length).alias("delay_veh_hours"),
        vmt(length, q, default_length).alias("vmt"),
        vht(v, length, q, default_length).alias("vht"),
    )


def exact_mean(c: Column) -> Column:
    """Unweighted mean of non-null values as an exact decimal quotient (null if none)."""
    return F.try_divide(F.sum(c), F.count(c))
