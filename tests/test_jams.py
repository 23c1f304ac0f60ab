"""Traffic jams and dated station versions against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from roadpulse import jobs
from roadpulse.operators.components import connected_components
from roadpulse.operators.stations import latest_snapshot
from roadpulse.plans import jams
from roadpulse.sources import tables
from tests.conftest import data_root

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    folder = data_root(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def _groups(nodes, links):
    """Sets of nodes joined by links."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    out = defaultdict(list)
    for n in nodes:
        out[top(n)].append(n)
    return out


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(1000, 1001 + i) for i in range(500)] + [(7, 7), (2000, None), (31, 40), (40, 32)]
    found = connected_components(spark.createDataFrame(links, "left long, right long"), "test-links").collect()
    real = [(a, b) for a, b in links if b is not None and a != b]
    want = {n: top for top, group in _groups({n for link in real for n in link}, real).items() for n in group}
    assert dict(map(tuple, found)) == want and len(found) == len(want)
    none = spark.createDataFrame([], "left long, right long")
    assert connected_components(none, "test-links").isEmpty()


def _jams(fact, attributes, mile):
    """Jams by linking all pairs of congested station-hours; ``attributes`` and ``mile`` are by station."""
    slow, free = defaultdict(list), set()
    for r in fact:
        s, speed = r["station_id"], r["avg_speed_mph"]
        if r["date_key"] != 19000101 and attributes[s]["lane_type"] == "ML" and speed is not None and speed > 0:
            at = (s, r["sample_datetime"].replace(minute=0, second=0, microsecond=0))
            slow[at].append(r["delay_veh_hours"]) if speed < 45 else free.add(at)
    free -= slow.keys()

    def place(s):
        found = (attributes[s]["freeway"], attributes[s]["direction_of_travel"], mile.get(s))
        return None if None in found else found

    links = [((s, t), (s, t + HOUR)) for s, t in slow if (s, t + HOUR) in slow]
    together, open_road = defaultdict(list), defaultdict(list)
    for of, into in ((slow, together), (free, open_road)):
        for s, t in of:
            if place(s):
                into[(*place(s)[:2], t)].append((place(s)[2], s))
    for (*road, t), stations in together.items():
        for a, s in stations:
            for b, other in stations:
                if a <= b <= a + 10 and not any(a < m < b for m, _ in open_road[(*road, t)]):
                    links.append(((s, t), (other, t)))
    found = set()
    for jam in _groups(slow, links).values():
        start = min(t for _, t in jam)
        miles = [mile[s] for s, _ in jam if mile.get(s) is not None]
        delays = [d for at in jam for d in slow[at] if d is not None]
        of = attributes[jam[0][0]]
        found.add((start, min(s for s, t in jam if t == start), max(t for _, t in jam), of["freeway"], of["direction_of_travel"],
                   len({s for s, _ in jam}), len(jam), max(miles) - min(miles) if miles else None,
                   sum(delays, Decimal(0)) if delays else None))
    return found


def test_jams_on_busy_roads(spark):
    # Made-up stations on three roads, one of them without a direction; some share a milepost or lack one.
    draw = random.Random(5)
    stations = [(s, draw.choice([5, 5, 80]), draw.choice(["N", "N", "N", None]), draw.choice(["ML"] * 9 + ["OR"]),
                 draw.choice([None, *[Decimal(m) for m in range(0, 60, 2)]])) for s in range(60)]
    hours = [(s, dt.datetime(2024, 1, 1, 5) + h * HOUR + dt.timedelta(minutes=draw.choice([0, 0, 0, 30])), 20240101,
              draw.choice([None, Decimal(0), *[Decimal(v) for v in (10, 20, 30, 44, 45, 60)]]), Decimal(draw.randrange(9)))
             for s, *_ in stations for h in range(19) if draw.random() < 0.8]
    hours += [(s, dt.datetime(2031, 1, 1), 19000101, Decimal(20), Decimal(1)) for s in range(5)]
    places = spark.createDataFrame(
        stations, "station_id long, freeway int, direction_of_travel string, lane_type string, abs_pm decimal(8,3)")
    fact = spark.createDataFrame(hours, "station_id long, sample_datetime timestamp_ntz, date_key long, "
                                        "avg_speed_mph decimal(6,2), delay_veh_hours decimal(12,3)")
    attributes = {r["station_id"]: r for r in places.collect()}
    want = _jams(fact.collect(), attributes, {s: r["abs_pm"] for s, r in attributes.items()})
    got = list(map(tuple, jams.freeway_jams(fact, places.drop("abs_pm"), places.select("station_id", "abs_pm")).collect()))
    assert len(got) == len(want) and set(got) == want
    assert max(jam[5] for jam in got) > 3 and len(got) > 20
    assert jams.freeway_jams(fact.limit(0), places.drop("abs_pm"), places.select("station_id", "abs_pm")).isEmpty()


def test_jams_of_whole_tables(spark, root):
    attributes = {r["station_id"]: r for r in jobs.station_latest_attributes(spark, root).collect()}
    mile = {r["station_id"]: r["abs_pm"] for r in latest_snapshot(tables.station_snapshots(spark, root)).collect()}
    got = list(map(tuple, jobs.freeway_jams(spark, root).collect()))
    assert len(got) == len(set(got)) and set(got) == _jams(jobs.load_fact_hourly(spark, root).collect(), attributes, mile)


def test_station_history_equals_brute_force(spark, root):
    attributes = {r["station_id"]: r for r in jobs.station_latest_attributes(spark, root).collect()}
    fields = ["freeway", "direction_of_travel", "station_type", "lane_count", "latitude", "longitude"]
    dated, unsure = {}, set()
    for r in sorted(tables.station_snapshots(spark, root).collect(), key=lambda r: (r["ingest_ts"], r["file_name"])):
        key, said = (r["station_id"], r["meta_effective_date"]), tuple(r[f] for f in fields)
        order = (r["ingest_ts"], r["file_name"])
        if key in dated and dated[key][0] == order and dated[key][1] != said:
            unsure.add(r["station_id"])
        dated[key] = (order, said)
    want = {}
    for s, of in attributes.items():
        runs = []
        for day, said in sorted((d, said) for (station, d), (_, said) in dated.items() if station == s and s not in unsure):
            if not runs or runs[-1][1] != said:
                runs.append((day, said))
        runs = runs or [(None, (of["freeway"], of["direction_of_travel"], of["lane_type"], None, None, None))]
        for i, (day, said) in enumerate(runs):
            want[s, day] = [runs[i + 1][0] if i + 1 < len(runs) else None, said, []]
    starts = defaultdict(list)
    for s, day in want:
        starts[s].append(day)
    for r in jobs.load_fact_hourly(spark, root).collect():
        if r["date_key"] != 19000101:
            s, day = r["station_id"], r["sample_datetime"].date()
            want[s, max((d for d in starts[s] if d and d <= day), default=starts[s][0])][2].append(r)
    total = lambda rows, c: sum(v) if (v := [r[c] for r in rows if r[c] is not None]) else None
    got = jobs.rebuild_station_history(spark, root).collect()
    sure = [r for r in got if r["station_id"] not in unsure]
    assert len(sure) == sum(s not in unsure for s, _ in want)
    for r in sure:
        until, said, rows = want[r["station_id"], r["valid_from"]]
        assert (r["valid_to"], tuple(r[f] for f in fields), r["hours"]) == (until, said, len(rows))
        assert r["total_flow_veh"] == total(rows, "total_flow_veh")
        assert r["total_delay_veh_hours"] == total(rows, "delay_veh_hours")
        speeds = [float(x["avg_speed_mph"]) for x in rows if x["avg_speed_mph"] is not None]
        assert r["avg_speed_mph"] == (pytest.approx(sum(speeds) / len(speeds)) if speeds else None)
