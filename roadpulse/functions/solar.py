"""Sunrise and sunset from date and coordinates (NOAA general solar position
approximation), as column expressions evaluated in the JVM.

Results are wall-clock local times in the given zone, accurate to a few
minutes, which is ample for classifying hourly readings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Solar zenith at sunrise and sunset, degrees (refraction and solar disc included).
SUNRISE_ZENITH_DEG = 90.833

# Zone of the readings' wall-clock times.
LOCAL_ZONE = "America/Los_Angeles"


def _fractional_year(d: Column) -> Column:
    return F.lit(2 * math.pi / 365.0) * (F.dayofyear(d) - 1)


def equation_of_time_min(d: Column) -> Column:
    g = _fractional_year(d)
    return 229.18 * (0.000075 + 0.001868 * F.cos(g) - 0.032077 * F.sin(g)
                     - 0.014615 * F.cos(2 * g) - 0.040849 * F.sin(2 * g))


def declination_rad(d: Column) -> Column:
    g = _fractional_year(d)
    return (0.006918 - 0.399912 * F.cos(g) + 0.070257 * F.sin(g) - 0.006758 * F.cos(2 * g)
            + 0.000907 * F.sin(2 * g) - 0.002697 * F.cos(3 * g) + 0.00148 * F.sin(3 * g))


def _hour_angle_deg(d: Column, lat: Column) -> Column:
    phi = F.radians(lat)
    decl = declination_rad(d)
    x = (F.lit(math.cos(math.radians(SUNRISE_ZENITH_DEG))) / (F.cos(phi) * F.cos(decl))
         - F.tan(phi) * F.tan(decl))
    # Polar day or night would leave [-1, 1]; clamp so the result stays defined.
    return F.degrees(F.acos(F.greatest(F.least(x, F.lit(1.0)), F.lit(-1.0))))


def _local_time(d: Column, utc_minutes: Column, zone: str) -> Column:
    utc = F.to_timestamp(d) + F.make_dt_interval(F.lit(0), F.lit(0), utc_minutes.cast("decimal(18,6)"))
    return F.from_utc_timestamp(utc, zone).cast("timestamp_ntz")


def sunrise(d: Column, lat: Column, lon: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local wall-clock sunrise on date ``d`` at latitude/longitude (degrees, east positive)."""
    minutes = 720 - 4 * (lon + _hour_angle_deg(d, lat)) - equation_of_time_min(d)
    return _local_time(d, minutes, zone)


def sunset(d: Column, lat: Column, lon: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local wall-clock sunset on date ``d``."""
    minutes = 720 - 4 * (lon - _hour_angle_deg(d, lat)) - equation_of_time_min(d)
    return _local_time(d, minutes, zone)
