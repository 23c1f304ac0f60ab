"""Small raw-reading and snapshot rows built by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

RAW_SCHEMA = (
    "ingest_batch_id string, ingest_ts timestamp_ntz, file_name string, file_row_number bigint, "
    "station_id bigint, sample_datetime timestamp_ntz, district int, freeway int, "
    "direction_of_travel string, lane_type string, station_length_mi decimal(6,3), "
    "samples bigint, pct_observed decimal(5,2), total_flow_veh decimal(10,2), "
    "avg_occupancy decimal(8,6), avg_speed_mph decimal(6,2)")

SNAPSHOT_SCHEMA = (
    "ingest_batch_id string, ingest_ts timestamp_ntz, file_name string, meta_effective_date date, "
    "station_id bigint, freeway int, direction_of_travel string, district int, county_id int, "
    "city_id bigint, state_pm string, abs_pm decimal(8,3), latitude decimal(9,6), "
    "longitude decimal(9,6), length_mi decimal(6,3), station_type string, lane_count int, "
    "station_name string")

T1 = dt.datetime(2024, 2, 1, 2, 0, 0)
T2 = dt.datetime(2024, 3, 1, 2, 0, 0)
T3 = dt.datetime(2024, 4, 1, 2, 0, 0)


def reading(batch, ts, file, row, station, hour, district=11, freeway=5, direction="N",
            lane="ML", length="0.500", flow="1000", speed="32.50", occupancy="0.120000"):
    dec = lambda x: None if x is None else Decimal(x)
    return (batch, ts, file, row, station, hour, district, freeway, direction, lane, dec(length),
            360, Decimal("100.00"), dec(flow), dec(occupancy), dec(speed))


def h(day, hour, month=1, year=2024):
    return dt.datetime(year, month, day, hour)


def two_batch_rows():
    """Readings of three batches covering the load scenarios.

    Station 1001: mainline, changes lane type in b2 (newer reading), and b2
    resends an old hour. Station 1002: b2 corrects a speed. Station 1003: an
    older reading in b2 carries another lane type (must not revert it).
    Station 1004: null freeway. Station 1005: null district. Station 1006: a
    reading dated 2031. b1 holds an exact repeated row and a flood of copies.
    """
    f1, f2, f3 = "d11_text_station_hour_2024_01.txt.gz", "d11_text_station_hour_2024_02.txt.gz", \
        "d11_text_station_hour_2024_03.txt.gz"
    b1 = [
        reading("b1", T1, f1, 1, 1001, h(8, 7)),
        reading("b1", T1, f1, 2, 1001, h(8, 8), speed="70.00"),
        reading("b1", T1, f1, 2, 1001, h(8, 8), speed="70.00"),  # exact repeat
        reading("b1", T1, f1, 3, 1002, h(8, 7), speed="40.00"),
        reading("b1", T1, f1, 4, 1003, h(20, 7), lane="ML"),
        reading("b1", T1, f1, 5, 1004, h(8, 7), freeway=None),
        reading("b1", T1, f1, 6, 1005, h(8, 7), district=None),
        reading("b1", T1, f1, 7, 1006, dt.datetime(2031, 1, 8, 7), speed=None),
        reading("b1", T1, f1, 8, 1001, h(9, 7), speed="0.00"),
    ] + [reading("b1", T1, f1, 100 + i, 1007, h(10, 3), speed=f"{30 + i % 7}.00")
         for i in range(40)]
    b2 = [
        reading("b2", T2, f2, 1, 1001, h(5, 7, month=2), lane="HV"),  # newer, new lane type
        reading("b2", T2, f2, 2, 1001, h(8, 7)),                       # resent old hour
        reading("b2", T2, f2, 3, 1002, h(8, 7), speed="45.00"),        # corrected speed
        reading("b2", T2, f2, 4, 1002, h(8, 9)),                       # new hour, loaded day
        reading("b2", T2, f2, 5, 1003, h(2, 7), lane="OR"),            # older, other type
    ]
    b3 = [reading("b3", T3, f3, 1, 1002, h(3, 7, month=3), speed=None, lane="OR")]
    return b1 + b2 + b3


def snapshot_rows():
    f1, f2 = "d11_text_meta_2024_01_15.txt", "d11_text_meta_2024_02_15.txt"
    lat, lon = Decimal("32.700000"), Decimal("-117.100000")
    return [
        ("b1", T1, f1, dt.date(2024, 1, 15), 1001, 5, "N", 11, 73, None, "R1.0", Decimal("1.000"),
         lat, lon, Decimal("0.500"), "ML", 4, "Main St"),
        ("b1", T1, f1, dt.date(2024, 1, 15), 1001, 5, "N", 11, 73, None, "R1.0", Decimal("1.000"),
         lat, lon, Decimal("0.500"), "ML", 4, "Main St"),                      # repeated row
        ("b2", T2, f2, dt.date(2024, 2, 15), 1001, 5, "N", 11, 73, None, "R1.0", Decimal("1.000"),
         lat, lon, Decimal("0.500"), "ML", 5, None),                           # new lanes, no name
        ("b1", T1, f1, dt.date(2024, 1, 15), 9999, 8, "S", 11, 73, 5, "R2.0", Decimal("2.000"),
         lat, lon, Decimal("0.300"), "ML", 3, "  ÉCOLE AVE  "),                 # no readings
    ]
