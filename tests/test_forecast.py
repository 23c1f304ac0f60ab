"""Speed forecasts: the same numbers as plain Python, better than a station's mean, and no look ahead."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import forecast
from roadpulse.plans.model import Warehouse

FACT = "station_id long, sample_datetime timestamp_ntz, date_key long, avg_speed_mph decimal(6,2)"
END = dt.datetime(2025, 6, 30, 17, 20)


def _run(spark, rows, lanes=None):
    """``rows`` are (station, time, speed)."""
    fact = [(s, t, 19000101 if t.year > 2030 else int(f"{t:%Y%m%d}"), None if v is None else Decimal(str(v))) for s, t, v in rows]
    lanes = lanes or {s: "ML" for s, _, _ in rows}
    return forecast.forecast_station_speeds(spark.createDataFrame(fact, FACT), spark.createDataFrame(
        list(lanes.items()), "station_id long, lane_type string")).collect()


def _usual(known, station, time):
    """The usual speed by its definition, one value at a time."""
    cell = lambda t: (t.weekday() >= 5, t.hour)
    if not known:
        return 65.0
    by_cell, own = defaultdict(list), defaultdict(list)
    for s, t, v in known:
        by_cell[cell(t)].append(v)
        if s == station:
            own[cell(t)].append(v)
    network = {c: sum(v) / len(v) for c, v in by_cell.items()}
    level = (sum(map(sum, own.values())) / sum(len(v) * network[c] for c, v in own.items())) if own else 1.0
    prior = level * network.get(cell(time), sum(v for _, _, v in known) / len(known))
    here = own[cell(time)]
    return (sum(here) + 2 * prior) / (len(here) + 2)


def test_equals_plain_python(spark):
    rows = [(s, END - dt.timedelta(hours=37 * i + s), 30 + (i * 7 + s * 5) % 40) for s in (1, 2) for i in range(400)]
    rows += [(3, END - dt.timedelta(days=3), 50.5), (1, END, 0.01)]  # a station new this year, and the latest reading
    noise = [(1, END - dt.timedelta(minutes=1), None), (2, END - dt.timedelta(minutes=1), 0),
             (1, dt.datetime(2034, 1, 1), 12), (9, END + dt.timedelta(days=1), 40)]
    got = _run(spark, rows + noise, {1: "ML", 2: "ML", 3: "ML", 9: "OR"})
    cut = END - dt.timedelta(days=365)
    past = [r for r in rows if r[1] <= cut]
    want = {(s, t): ("test", v, _usual(past, s, t)) for s, t, v in rows if t > cut}
    for s in (1, 2, 3):
        for i in range(168):
            t = dt.datetime(2025, 6, 30, 18) + dt.timedelta(hours=i)
            want[s, t] = ("forecast", None, _usual(rows, s, t))
    assert len(got) == len(want)
    for r in got:
        kind, actual, predicted = want[r.station_id, r.sample_datetime]
        assert r.kind == kind and r.actual_speed_mph == (None if actual is None else Decimal(str(actual)))
        assert r.predicted_speed_mph == pytest.approx(predicted) and r.predicted_speed_mph > 0


def test_without_past_or_rows(spark):
    got = _run(spark, [(1, END, 20), (1, END - dt.timedelta(hours=5), 30)])
    assert {r.predicted_speed_mph for r in got if r.kind == "test"} == {65.0}
    assert sum(r.kind == "forecast" for r in got) == 168
    assert _run(spark, [(1, END, None)]) == []


def test_beats_the_station_mean_without_looking_ahead(spark, small_root):
    w = Warehouse(spark, small_root)
    fact, lanes = w.fact(), w.station_attributes()
    tested = forecast.forecast_station_speeds(fact, lanes).where("kind = 'test'").toPandas()
    known = fact.where("avg_speed_mph > 0 and date_key > 19000101").select("station_id", "sample_datetime", F.col("avg_speed_mph").cast("double")).toPandas()
    past = known[known["sample_datetime"] < tested["sample_datetime"].min()]
    mean = tested["station_id"].map(past.groupby("station_id")["avg_speed_mph"].mean())
    actual = tested["actual_speed_mph"].astype(float)
    judged = mean.notna()
    error = (actual - tested["predicted_speed_mph"])[judged].abs().mean()
    assert error <= 0.8 * (actual - mean)[judged].abs().mean()

    held_out = F.col("sample_datetime") >= F.lit(tested["sample_datetime"].min().to_pydatetime()).cast("timestamp_ntz")
    other = fact.withColumn("avg_speed_mph", F.when(held_out & (F.col("avg_speed_mph") > 0), F.lit(Decimal("1.00"))).otherwise(
        F.col("avg_speed_mph")).cast("decimal(6,2)"))
    again = forecast.forecast_station_speeds(other, lanes).where("kind = 'test'").toPandas()
    key = ["station_id", "sample_datetime"]
    same = tested.merge(again, on=key)
    assert len(same) == len(tested) and (same["predicted_speed_mph_x"] - same["predicted_speed_mph_y"]).abs().max() < 1e-9
