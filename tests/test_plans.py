"""Physical plans: no Python evaluation, pruned scans, broadcast dimensions,
map-side reduction before shuffles, and partition filters on stored tables."""

from __future__ import annotations

import contextlib
import datetime
import io
import tempfile

import pytest

from roadpulse import jobs
from roadpulse.session import apply_job_settings
from roadpulse.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

CHECKED = ["load_fact_hourly", "daily_station_rollup", "day_vs_night", "wait_by_freeway_hour",
           "holiday_vs_normal", "top_bottlenecks", "district_summary", "copy_hourly_files",
           "corrected_readings", "batch_dedupe_stats", "station_scd2_history",
           "rollup_matches_fact", "season_aware_daylight", "delay_p95_by_freeway",
           "peak_period_delay_by_district"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_evaluation(spark, tiny_root, name):
    text = plan_text(getattr(jobs, name)(spark, tiny_root))
    assert not any(node in text for node in PYTHON_NODES)


def test_day_vs_night_plan(spark, tiny_root):
    text = plan_text(jobs.day_vs_night(spark, tiny_root))
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].split("\n")[0]
    for unused in ("avg_occupancy", "pct_observed", "samples", "lane_type"):
        assert unused not in read_schema
    # Deduplication keeps one row per key before and after the exchange.
    assert "WindowGroupLimit" in text and "Partial" in text
    assert text.count("BroadcastHashJoin") >= 3
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_period_reaches_the_scan(spark, tiny_root):
    text = plan_text(jobs.day_vs_night_for_period(spark, tiny_root))
    pushed = [line for line in text.split("\n") if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(sample_datetime,2023-01-01" in line and "LessThan(sample_datetime,2024-01-01" in line
               for line in pushed)


def test_scan_tasks_stay_small(spark):
    apply_job_settings(spark)
    spark.range(6_000_000).selectExpr("xxhash64(id) as v").coalesce(1).write.parquet(folder := tempfile.mkdtemp() + "/t")
    assert spark.read.parquet(folder).rdd.getNumPartitions() >= 3  # some 48 MB in one file
