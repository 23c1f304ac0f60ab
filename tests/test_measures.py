"""Traffic measures on hand-worked cases, exact to the last decimal place."""

from __future__ import annotations

from decimal import Decimal

import pytest

from roadpulse.functions.measures import with_measures

SCHEMA = "avg_speed_mph decimal(6,2), station_length_mi decimal(6,3), total_flow_veh decimal(10,2)"

CASES = [
    # speed, length, flow -> delay per vehicle, delay vehicle-hours, vmt, vht
    ("32.50", "0.500", "1000", "0.462", "7.692", "500.000", "15.385"),
    ("65.00", "0.500", "1000", "0.000", "0.000", "500.000", "7.692"),
    ("70.00", "0.500", "1000", "0.000", "0.000", "500.000", "7.143"),
    ("0.00", "0.500", "1000", None, None, "500.000", None),
    (None, "0.500", "1000", None, None, "500.000", None),
    ("20.00", None, "1200", "1.038", "20.769", "600.000", "30.000"),
    ("40.00", "1.250", None, "0.721", "0.000", "0.000", "0.000"),
]


def _d(x):
    return None if x is None else Decimal(x)


@pytest.mark.parametrize("case", CASES)
def test_measure_cases(spark, case):
    v, length, q, *expected = case
    df = spark.createDataFrame([(_d(v), _d(length), _d(q))], SCHEMA)
    row = with_measures(df).first()
    got = [row["delay_min_per_veh"], row["delay_veh_hours"], row["vmt"], row["vht"]]
    assert got == [_d(e) for e in expected]


def test_measure_types(spark):
    df = spark.createDataFrame([(_d("30.00"), _d("1.000"), _d("500"))], SCHEMA)
    types = dict(with_measures(df).dtypes)
    assert types["delay_min_per_veh"] == "decimal(8,3)"
    assert types["delay_veh_hours"] == "decimal(12,3)"
    assert types["vmt"] == "decimal(14,3)"
    assert types["vht"] == "decimal(14,3)"


def test_overflow_fails_the_load(spark):
    # A 999.999-mile segment at 0.01 mph cannot fit decimal(8,3) minutes.
    df = spark.createDataFrame([(_d("0.01"), _d("999.999"), _d("1"))], SCHEMA)
    with pytest.raises(Exception):
        with_measures(df).collect()
