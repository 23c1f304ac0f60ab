"""Jobs without reference SQL, checked against brute-force pandas versions on the
small tables, or against exact values for the approximate ones."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
import pytest

from roadpulse import jobs
from roadpulse.plans import reports


@pytest.fixture(scope="module")
def raw_pd(small_root):
    return pd.read_parquet(f"{small_root}/hour_readings.parquet")


def _batch_order(raw_pd):
    t = raw_pd.groupby("ingest_batch_id")["ingest_ts"].max().reset_index()
    t = t.sort_values(["ingest_ts", "ingest_batch_id"]).reset_index(drop=True)
    return {b: i for i, b in enumerate(t["ingest_batch_id"])}


def _dedupe(df):
    return (df.sort_values(["ingest_ts", "file_name", "file_row_number"])
            .groupby(["station_id", "sample_datetime"], as_index=False).tail(1))


VALUES = ["district", "freeway", "direction_of_travel", "lane_type", "station_length_mi",
          "samples", "pct_observed", "total_flow_veh", "avg_occupancy", "avg_speed_mph"]


def _same(a, b):
    return (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b)


def test_corrected_readings(spark, small_root, raw_pd):
    order = _batch_order(raw_pd)
    per = []
    for b, g in raw_pd.groupby("ingest_batch_id"):
        d = _dedupe(g).copy()
        d["seq"] = order[b]
        per.append(d)
    per = pd.concat(per)
    expected = {}
    for key, g in per.groupby(["station_id", "sample_datetime"]):
        if len(g) < 2:
            continue
        g = g.sort_values("seq")
        first, last = g.iloc[0], g.iloc[-1]
        differ = any(not _same(first[c], last[c]) for c in VALUES)
        expected[(int(key[0]), pd.Timestamp(key[1]))] = (
            len(g), first["ingest_batch_id"], last["ingest_batch_id"], differ)
    got = {(r["station_id"], pd.Timestamp(r["sample_datetime"])):
           (r["batches"], r["first_batch"], r["last_batch"], r["values_differ"])
           for r in jobs.corrected_readings(spark, small_root).collect()}
    assert got == expected and len(got) > 0


def test_batch_dedupe_stats(spark, small_root, raw_pd):
    order = _batch_order(raw_pd)
    first_seen = {}
    for b in sorted(order, key=order.get):
        g = raw_pd[raw_pd["ingest_batch_id"] == b]
        for k in set(zip(g["station_id"], g["sample_datetime"])):
            first_seen.setdefault(k, b)
    expected = {}
    for b, g in raw_pd.groupby("ingest_batch_id"):
        keys = set(zip(g["station_id"], g["sample_datetime"]))
        new = sum(1 for k in keys if first_seen[k] == b)
        distinct = len(g.astype(str).drop_duplicates())
        expected[b] = (len(g), len(g) - distinct, len(keys), new, len(keys) - new)
    got = {r["ingest_batch_id"]: tuple(r)[1:]
           for r in jobs.batch_dedupe_stats(spark, small_root).collect()}
    assert got == expected


def test_changed_stations_latest_batch(spark, small_root, raw_pd):
    order = _batch_order(raw_pd)
    last = max(order, key=order.get)
    t = raw_pd.loc[raw_pd["ingest_batch_id"] == last, "ingest_ts"].max()

    def attrs(df):
        d = _dedupe(df).sort_values("sample_datetime").groupby("station_id").tail(1)
        return d.set_index("station_id")[["freeway", "direction_of_travel", "district",
                                          "lane_type"]]
    before = attrs(raw_pd[raw_pd["ingest_ts"] < t])
    after = attrs(raw_pd[raw_pd["ingest_ts"] <= t])
    fill = {"freeway": -1, "district": -1, "direction_of_travel": "", "lane_type": ""}
    both = before.index.intersection(after.index)
    b, a = before.loc[both].fillna(fill), after.loc[both].fillna(fill)
    expected = sorted(int(s) for s in both if (b.loc[s] != a.loc[s]).any())
    got = sorted(r["station_id"] for r in jobs.changed_stations(spark, small_root).collect())
    assert got == expected


def test_versions_are_whole(spark, small_root):
    rows = jobs.station_version_integrity(spark, small_root).collect()
    assert rows and all(r["ok"] for r in rows)


def test_rollup_matches_fact(spark, small_root):
    rows = jobs.rollup_matches_fact(spark, small_root).collect()
    assert rows and all(r["matches"] for r in rows)


def test_approximate_station_counts(spark, small_root, raw_pd):
    d = raw_pd[raw_pd["district"].notna()]
    exact = d.groupby([d["sample_datetime"].dt.year, d["sample_datetime"].dt.month,
                       "district"]).agg(rows=("station_id", "size"),
                                        stations=("station_id", "nunique"))
    for r in jobs.approx_stations_per_district_month(spark, small_root).collect():
        e = exact.loc[(r["year"], r["month"], r["district"])]
        assert r["raw_rows"] == e["rows"]
        n = e["stations"]
        assert abs(r["approx_stations"] - n) <= (1 if n < 20 else 0.05 * n)


def test_p95_rank_condition(spark, small_root):
    rollup = jobs.daily_station_rollup(spark, small_root).toPandas()
    rollup = rollup[rollup["district"].between(1, 12) & rollup["total_delay_veh_hours"].notna()]
    rollup["label"] = ("SR-" + rollup["freeway"].astype(str) + " "
                       + rollup["direction_of_travel"])
    rollup["year"] = rollup["date_key"] // 10000
    groups = {k: sorted(g["total_delay_veh_hours"]) for k, g in
              rollup.groupby(["label", "district", "year"])}
    out = jobs.delay_p95_by_freeway(spark, small_root).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r["freeway_label"], r["district"], r["year"])]
        n = len(values)
        assert r["station_days"] == n
        target, slack = math.ceil(0.95 * n), math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["p95_delay_veh_hours"]]
        assert any(abs(rank - target) <= slack for rank in ranks)


def test_top_n_is_prefix_of_ranking(spark, small_root):
    full = jobs.top_bottlenecks(spark, small_root).collect()
    top = jobs.top_n_bottlenecks(spark, small_root, n=5).collect()
    assert [r["rank"] for r in top] == list(range(1, min(5, len(full)) + 1))
    assert [(r["station_id"], r["year"]) for r in top] == [
        (r["station_id"], r["year"]) for r in full[:5]]


def test_holiday_rows(spark, small_root):
    rows = jobs.holiday_vs_normal(spark, small_root).collect()
    holidays = {r["holiday_date"]: r for r in jobs.dim_holiday_calendar(spark, small_root).collect()}
    for r in rows:
        h = holidays.get(r["full_date"])
        assert r["day_class"] == ("HOLIDAY" if h else "NON_HOLIDAY")
        assert r["holiday_name"] == (h["holiday_name"] if h else "")
    base = jobs.holiday_vs_weekday_baseline(spark, small_root).collect()
    assert len(base) == sum(1 for r in rows if r["day_class"] == "HOLIDAY")


def test_raw_rows_by_year_lists_every_year(spark, small_root, raw_pd):
    got = {r["year"]: r["raw_rows"]
           for r in jobs.raw_rows_by_year(spark, small_root, years=[2018, "2019-2020", 2019])
           .collect()}
    counts = raw_pd["sample_datetime"].dt.year.value_counts()
    assert got == {2018: int(counts.get(2018, 0)), 2019: int(counts.get(2019, 0)),
                   2020: int(counts.get(2020, 0))}


def test_backfill_years(spark, small_root):
    all_files = jobs.backfill_years(spark, small_root).collect()
    some = jobs.backfill_years(spark, small_root, years=[2019, "2021-2022", 1990]).collect()
    assert {r["year"] for r in some} <= {2019, 2021, 2022}
    assert len(some) == sum(1 for r in all_files if r["year"] in (2019, 2021, 2022))
    assert all(r["kind"] in ("hourly", "meta") for r in all_files)


def test_snapshot_changes(spark, small_root):
    snaps = pd.read_parquet(f"{small_root}/station_snapshots.parquet")
    fields = ["lane_count", "station_type", "latitude", "longitude"]
    per = (snaps.sort_values(["ingest_ts", "file_name"])
           .groupby(["station_id", "meta_effective_date"]).tail(1)
           .sort_values(["station_id", "meta_effective_date"]))
    expected = {}
    for sid, g in per.groupby("station_id"):
        prev = None
        for _, row in g.iterrows():
            if prev is not None:
                changed = [f for f in fields if not _same(prev[f], row[f])]
                if changed:
                    expected[(sid, row["meta_effective_date"])] = ",".join(changed)
            prev = row
    got = {(r["station_id"], pd.Timestamp(r["meta_effective_date"]).date()): r["changed"]
           for r in jobs.snapshot_attribute_changes(spark, small_root).collect()}
    expected = {(k[0], pd.Timestamp(k[1]).date()): v for k, v in expected.items()}
    assert got == expected


def test_season_aware_daylight(spark, small_root):
    rows = jobs.season_aware_daylight(spark, small_root).collect()
    fixed = jobs.day_vs_night(spark, small_root).collect()
    assert sum(r["hourly_rows"] for r in rows) == sum(r["hourly_rows"] for r in fixed)
    for r in rows:
        if r["sunrise"] is not None:
            assert r["sunrise"] < r["sunset"]
            assert 4 <= r["sunrise"].hour <= 8 and 16 <= r["sunset"].hour <= 21


def test_published_counts(spark, small_root):
    got = {r["view_name"]: (r["row_count"], r["extract"])
           for r in jobs.publish_view_extracts(spark, small_root).collect()}
    assert got["day_vs_night"] == (jobs.day_vs_night(spark, small_root).count(), True)
    assert got["district_summary"][1] is False and len(got) == 5


def test_period_filter_partitions_the_view(spark, small_root):
    import datetime as dt
    whole = sorted(map(tuple, jobs.day_vs_night(spark, small_root).collect()))
    early = jobs.day_vs_night_for_period(spark, small_root, dt.date(1900, 1, 1),
                                         dt.date(2022, 12, 31)).collect()
    late = jobs.day_vs_night_for_period(spark, small_root, dt.date(2023, 1, 1),
                                        dt.date(2030, 12, 31)).collect()
    assert sorted(map(tuple, early + late)) == whole
    one = jobs.day_vs_night_for_period(spark, small_root, dt.date(2023, 1, 1),
                                       dt.date(2023, 12, 31), district=4).collect()
    assert all(r["district"] == 4 and r["year"] == 2023 for r in one)


def test_peak_period_delay_adds_up(spark, small_root):
    rows = jobs.peak_period_delay_by_district(spark, small_root).collect()
    fact = jobs.load_fact_hourly(spark, small_root).toPandas()
    fact = fact[fact["district"].between(1, 12)]
    assert sum(r["hourly_rows"] for r in rows) == len(fact)
    by_district = {}
    for r in rows:
        if r["total_delay_veh_hours"] is not None:
            by_district[r["district"]] = by_district.get(r["district"], 0) + r["total_delay_veh_hours"]
    expected = fact.dropna(subset=["delay_veh_hours"]).groupby("district")["delay_veh_hours"].sum()
    assert {int(k): v for k, v in expected.items()} == by_district
    assert {r["peak_period"] for r in rows} <= {"AM_PEAK", "MIDDAY", "PM_PEAK", "EVENING",
                                                "OVERNIGHT"}


def test_holiday_baseline_is_the_exact_mean(spark):
    rows = [("I-5 N", "Los Angeles", "Monday", 2024, c, f"2024-01-0{i}", n, Decimal(v))
            for i, (c, n, v) in enumerate([("NON_HOLIDAY", None, "0.001"), ("NON_HOLIDAY", None, "0.001"),
                                           ("NON_HOLIDAY", None, "0.002"), ("HOLIDAY", "New Year", "1.000")], 1)]
    table = spark.createDataFrame(rows, "freeway_label string, district_name string, day_name string, year int, day_class string, "
                                        "full_date string, holiday_name string, total_delay_veh_hours decimal(14,3)")
    row = reports.holiday_vs_weekday_baseline(table).first()
    assert row.baseline_delay_veh_hours == 0.004 / 3 and row.delay_ratio == 1.0 / (0.004 / 3)


def test_raw_rows_of_all_years(spark):
    table = spark.createDataFrame([("2023-05-01 01:00:00",), ("2024-05-01 01:00:00",), ("2024-06-01 01:00:00",), (None,)],
                                  "t string").selectExpr("cast(t as timestamp_ntz) as sample_datetime")
    assert sorted(map(tuple, reports.raw_rows_by_year(spark, table, "all").collect())) == [(2023, 1), (2024, 2)]
