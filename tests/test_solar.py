"""Sunrise and sunset from the solar approximation, against published local times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import solar

# Los Angeles (34.05 N, 118.24 W): published sunrise and sunset, local wall-clock time.
CASES = [
    (dt.date(2024, 6, 20), dt.datetime(2024, 6, 20, 5, 42), dt.datetime(2024, 6, 20, 20, 8)),
    (dt.date(2024, 12, 21), dt.datetime(2024, 12, 21, 6, 55), dt.datetime(2024, 12, 21, 16, 47)),
]


@pytest.mark.parametrize("day,rise,set_", CASES)
def test_los_angeles(spark, day, rise, set_):
    df = spark.createDataFrame([(day, 34.05, -118.24)], "d date, lat double, lon double")
    row = df.select(solar.sunrise(F.col("d"), F.col("lat"), F.col("lon")).alias("r"),
                    solar.sunset(F.col("d"), F.col("lat"), F.col("lon")).alias("s")).first()
    assert abs((row["r"] - rise).total_seconds()) <= 5 * 60
    assert abs((row["s"] - set_).total_seconds()) <= 5 * 60
