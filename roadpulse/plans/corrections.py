"""Corrected readings of hours that the stored fact already holds.

A load adds hours and never changes them, so a corrected reading stays in
staging. This step brings such values into the fact and its rollup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.measures import with_measures
from roadpulse.operators.rollup import daily_rollup
from roadpulse.plans import load
from roadpulse.plans.load import StoredWarehouse
from roadpulse.plans.model import materialise
from roadpulse.schemas import VERSION_ROLLUP_COLUMNS, VERSION_ROLLUP_KEYS

KEY = ["station_id", "version_from", "sample_datetime"]
VALUES = ["samples", "pct_observed", "total_flow_veh", "avg_occupancy", "avg_speed_mph",
          "delay_min_per_veh", "delay_veh_hours", "vmt", "vht"]
# Changed rows sent to every task at once, some 150 bytes each.
CHANGED_AT_ONCE = 300_000


def apply_corrections(wh: StoredWarehouse) -> DataFrame:
    """Give every fact row the values that staging holds for its hour, and refresh the rollup.

    Returns the rows that changed, with old and new speed, flow and delay. Only
    partitions with such rows are written, a few at a time, so that their new values
    fit in every task and the fact need not be shuffled. The rollup goes first: after
    a failure the fact still differs, so a second run finds and repeats the same work.
    """
    changed = materialise(_changed_rows(wh.read("fact"), wh.read("staging")))
    for parts, count in _groups(changed.groupBy("date_part").count().orderBy("date_part").collect()):
        some, small = changed.where(F.col("date_part").isin(parts)), count <= CHANGED_AT_ONCE
        new = some.select(*KEY, F.struct(*[F.col(f"new.{c}") for c in VALUES]).alias("new"))
        fact = wh.read("fact", parts).join(F.broadcast(new) if small else new, KEY, "left")
        fact = fact.withColumns({c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in VALUES})
        _refresh_dates(wh, fact, some.select("date_key").distinct(), parts)
        (wh.replace_as_ordered if small else wh.replace)("fact", fact.select(*load.column_names("fact")))
    shown = {"speed": "avg_speed_mph", "flow": "total_flow_veh", "delay": "delay_veh_hours"}
    return changed.select(*KEY, F.col("old.ingest_batch_id").alias("old_batch"), F.col("new.ingest_batch_id").alias("new_batch"),
                          *[F.col(f"{side}.{c}").alias(f"{side}_{name}") for name, c in shown.items() for side in ("old", "new")])


def _groups(counts: list[tuple[int, int]]) -> list[tuple[list[int], int]]:
    """Partitions with their changed rows, in groups of at most ``CHANGED_AT_ONCE`` rows or one partition."""
    groups: list[tuple[list[int], int]] = []
    for part, count in counts:
        if groups and groups[-1][1] + count <= CHANGED_AT_ONCE:
            groups[-1] = ([*groups[-1][0], part], groups[-1][1] + count)
        else:
            groups.append(([part], count))
    return groups


def _changed_rows(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Fact rows whose values differ from those of staging, nulls being equal."""
    hour, held = ["station_id", "sample_datetime"], [*VALUES, "ingest_batch_id"]
    latest = with_measures(staging).select(*hour, F.struct(*held).alias("new"))
    both = fact.select(*KEY, "date_key", "date_part", F.struct(*held).alias("old")).join(latest, hour)
    return both.where(reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in VALUES]))


def _refresh_dates(wh: StoredWarehouse, fact: DataFrame, dates: DataFrame, parts: list[int]) -> None:
    """Recompute some dates of the rollup; they keep the batch that last added to them."""
    dates = F.broadcast(dates)  # calendar days
    before = wh.read("rollup", parts)
    stamps = before.select("date_key", "ingest_batch_id", "loaded_at", "date_part").distinct()
    fresh = daily_rollup(fact.join(dates, "date_key", "left_semi"), VERSION_ROLLUP_KEYS).join(F.broadcast(stamps), "date_key")
    wh.replace("rollup", before.join(dates, "date_key", "left_anti").unionByName(
        fresh.select(*VERSION_ROLLUP_COLUMNS, "ingest_batch_id", "loaded_at", "date_part")))
