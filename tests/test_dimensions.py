"""Generated dimensions: sizes, sentinel row, holiday rules and hour classes."""

from __future__ import annotations

import datetime as dt

from roadpulse.operators import dimensions as dims


def test_date_dimension(spark):
    rows = {r["date_key"]: r for r in dims.dim_date(spark).collect()}
    assert len(rows) == 5845
    unknown = rows[19000101]
    assert unknown["full_date"] == dt.date(1900, 1, 1) and unknown["year"] == 1900
    assert unknown["day_name"] == "Unknown" and unknown["month_name"] == "Unknown"
    assert unknown["is_weekend"] is False and unknown["week_of_year"] == 1
    sunday = rows[20240107]
    assert (sunday["day_of_week"], sunday["day_name"], sunday["is_weekend"]) == (0, "Sun", True)
    assert rows[20210103]["week_of_year"] == 53  # ISO week of a Sunday after New Year
    assert rows[20241231]["quarter"] == 4 and rows[20240229]["month_name"] == "Feb"


def test_holiday_dimension(spark):
    rows = {r["holiday_date"]: r for r in dims.dim_holiday(spark).collect()}
    assert len(rows) == 70
    types = [r["holiday_type"] for r in rows.values()]
    assert types.count("FEDERAL") == 55 and types.count("STATE") == 10
    assert types.count("OBSERVED") == 5
    assert rows[dt.date(2023, 11, 10)]["holiday_name"] == "Veterans Day (Observed)"
    assert rows[dt.date(2022, 6, 20)]["holiday_name"] == "Juneteenth (Observed)"
    assert rows[dt.date(2024, 4, 1)]["holiday_type"] == "OBSERVED"
    assert dt.date(2021, 12, 31) not in rows and dt.date(2026, 7, 3) not in rows
    assert rows[dt.date(2024, 11, 28)]["holiday_name"] == "Thanksgiving"
    assert rows[dt.date(2024, 11, 29)]["is_travel_heavy"] is True
    assert rows[dt.date(2025, 5, 26)]["holiday_name"] == "Memorial Day"
    assert rows[dt.date(2024, 1, 15)]["holiday_name"] == "Martin Luther King Jr. Day"


def test_time_of_day_and_districts(spark):
    hours = {r["hour_of_day"]: r for r in dims.dim_time_of_day(spark).collect()}
    assert len(hours) == 24 and hours[7]["hour_label"] == "07:00"
    assert [hours[h]["peak_period"] for h in (5, 6, 9, 15, 19, 22)] == [
        "OVERNIGHT", "AM_PEAK", "MIDDAY", "PM_PEAK", "EVENING", "OVERNIGHT"]
    assert hours[19]["is_daylight_approx"] and not hours[20]["is_daylight_approx"]
    assert hours[8]["is_peak"] and not hours[12]["is_peak"]
    districts = {r["district"]: r for r in dims.dim_district(spark).collect()}
    assert len(districts) == 12 and 0 not in districts
    assert districts[7]["region"] == "SoCal" and districts[10]["hq_city"] == "Stockton"


def test_insert_missing_and_upsert(spark):
    from roadpulse.operators.merge import insert_missing, upsert
    target = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    source = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    assert sorted(map(tuple, upsert(target, source, ["k"]).collect())) == [
        (1, "a"), (2, "b"), (3, "c")]
    assert [tuple(r) for r in insert_missing(target, source, ["k"]).collect()] == [(3, "c")]
