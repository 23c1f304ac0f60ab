"""The stored warehouse from all its raw readings at once.

Running batch after batch costs a dozen jobs each. The tables that such a replay
leaves can also be stated directly, which serves a first load of many years and
the removal of a batch:

* a version opens where a station's attributes change from one batch to the next;
* a batch's copy of a station-hour was the latest when that batch ran, so it
  loaded unless an earlier batch had loaded the hour under the same version;
* a date's rollup was last refreshed by the last batch that added rows to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.functions.labels import freeway_label, station_placeholder_name
from roadpulse.operators.dedupe import LOAD_ORDER, batch_times, top_per_key
from roadpulse.operators.rollup import daily_rollup, last_batch_per_date
from roadpulse.operators.versions import version_spans
from roadpulse.plans import load
from roadpulse.plans.load import StoredWarehouse
from roadpulse.plans.model import materialise
from roadpulse.schemas import ENRICHED_COLUMNS, META_COLUMNS, VERSION_ROLLUP_COLUMNS, VERSION_ROLLUP_KEYS

SNAPSHOT_ORDER = ["meta_effective_date", "ingest_ts", "file_name"]


def load_history(wh: StoredWarehouse, raw: DataFrame, meta: DataFrame | None = None) -> None:
    """Fill an empty warehouse with what :func:`load.replay` leaves after every batch of ``raw``."""
    load.seed_dimensions(wh)
    raw = load.stage_raw(wh, raw)
    meta = load.stage_raw(wh, meta, "raw_meta") if meta is not None else None
    order = materialise(batch_times(raw))
    build_dimensions(wh, raw, meta, order)
    delivered = load.in_slices(raw, "ingest_batch_id", raw).withColumn("sample_part", load.sample_part(wh.grain))
    wh.replace_as_ordered("staging", top_per_key(delivered, ["ingest_batch_id", "slice", *load.HOUR], LOAD_ORDER,
                                                 load.column_names("staging")))
    build_facts(wh, wh.read("staging", every_copy=True), order)
    files = raw.groupBy("ingest_batch_id", "file_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
    wh.replace("loaded_files", files.join(F.broadcast(order), "ingest_batch_id").select(
        "file_name", F.lit(None).cast("bigint").alias("size_bytes"), F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.col("batch_ts").alias("loaded_at"), "rows_loaded", "ingest_batch_id"))


def build_dimensions(wh: StoredWarehouse, raw: DataFrame, meta: DataFrame | None, order: DataFrame) -> None:
    """Station versions and route pairs of all batches; keys already given stay."""
    versions = materialise(version_spans(raw, order))
    named = _with_metadata(versions, meta, order)
    held = wh.read("dim_station").select("station_id", "effective_from", "station_sk")
    values = {"station_type": F.col("lane_type"), "created_at": F.col("effective_from"),
              **{name: F.col(f"latest.{field}") for name, field in load.LATEST_READING_FIELDS.items()}}
    rows = named.join(held, ["station_id", "effective_from"], "left").withColumns(values)
    base = F.coalesce(held.select(F.max("station_sk")).scalar(), F.lit(0))
    wh.replace("dim_station", load.number_new_rows(rows.select(*load.column_names("dim_station")), "station_sk", base))

    opened = versions.where("freeway is not null and direction_of_travel is not null").groupBy(
        "freeway", "direction_of_travel", F.col("effective_from").alias("created_at")).agg(F.min("district").alias("district"))
    pairs = opened.groupBy(F.col("freeway").alias("freeway_number"), "direction_of_travel").agg(
        F.min(F.struct("created_at", "district")).alias("first"))
    held = wh.read("dim_freeway").select("freeway_number", "direction_of_travel", "freeway_sk")
    rows = pairs.join(held, ["freeway_number", "direction_of_travel"], "left").select(
        "freeway_sk", "freeway_number", "direction_of_travel",
        freeway_label(F.col("freeway_number"), F.col("direction_of_travel")).alias("freeway_label"),
        "first.district", "first.created_at")
    base = F.coalesce(held.select(F.max("freeway_sk")).scalar(), F.lit(0))
    wh.replace("dim_freeway", load.number_new_rows(rows, "freeway_sk", base))


def _with_metadata(versions: DataFrame, meta: DataFrame | None, order: DataFrame) -> DataFrame:
    """Versions with the metadata that was the latest while they were current."""
    types = dict(f.split(" ", 1) for f in load.schema_fields(load.DIM_STATION_SCHEMA))
    if meta is None:
        return versions.withColumns({c: F.lit(None).cast(types[c]) for c in ENRICHED_COLUMNS}).withColumn(
            "station_name", station_placeholder_name(F.col("station_id")))
    fields = F.struct(*SNAPSHOT_ORDER, *META_COLUMNS[1:])
    by_batch = Window.partitionBy("station_id").orderBy("batch_ts", "ingest_batch_id")
    states = (meta.groupBy("station_id", "ingest_batch_id").agg(F.max(fields).alias("latest"))
              .join(F.broadcast(order), "ingest_batch_id")
              .select(F.col("station_id").alias("of_station"), F.col("batch_ts").alias("known_from"),
                      F.lead("batch_ts").over(by_batch).alias("known_to"), F.max("latest").over(by_batch).alias("state")))
    overlap = ((F.col("station_id") == F.col("of_station"))
               & (F.col("effective_to").isNull() | (F.col("known_from") < F.col("effective_to")))
               & (F.col("known_to").isNull() | (F.col("known_to") > F.col("effective_from"))))
    last = versions.join(states, overlap).groupBy("station_id", "effective_from").agg(
        F.max_by("state", "known_from").alias("state"),
        # A snapshot without a name leaves the name as it was.
        F.max_by("state.station_name", F.when(F.col("state.station_name").isNotNull(), F.col("known_from"))).alias("name"))
    return versions.join(last, ["station_id", "effective_from"], "left").withColumns(
        {**{c: F.col(f"state.{c}") for c in ENRICHED_COLUMNS},
         "station_name": F.coalesce("name", station_placeholder_name(F.col("station_id")))})


def build_facts(wh: StoredWarehouse, copies: DataFrame, order: DataFrame, facts: list[int] | None = None) -> None:
    """Fact and rollup from every batch's staged ``copies``, or only the partitions ``facts`` of both.

    Each of these is replaced whole, and one that has no rows any more is emptied.
    """
    copies = load.dated(copies, wh.grain)
    if facts is not None:
        copies = copies.where(F.col("date_part").isin(facts))
    _replace_parts(wh, "fact", _fact_history(wh, copies, order), facts, wh.replace_as_ordered)
    fact = wh.read("fact", facts)
    stamps = F.broadcast(last_batch_per_date(fact, order))  # calendar days
    rollup = daily_rollup(fact, VERSION_ROLLUP_KEYS).join(stamps, "date_key").select(
        *VERSION_ROLLUP_COLUMNS, "ingest_batch_id", F.col("batch_ts").alias("loaded_at"),
        load.date_part(wh.grain).alias("date_part"))
    _replace_parts(wh, "rollup", rollup, facts, wh.replace)


def _fact_history(wh: StoredWarehouse, copies: DataFrame, order: DataFrame) -> DataFrame:
    """Fact rows that the batches loaded one after the other, from each batch's copy of a station-hour."""
    delivered = copies.join(F.broadcast(order), "ingest_batch_id")
    versions = wh.read("dim_station").select(F.col("station_id").alias("of_station"), "station_sk",
                                             F.col("effective_from").alias("version_from"), "effective_to")
    then = ((F.col("station_id") == F.col("of_station")) & (F.col("version_from") <= F.col("batch_ts"))
            & (F.col("effective_to").isNull() | (F.col("batch_ts") < F.col("effective_to"))))
    pairs = wh.read("dim_freeway").select(F.col("freeway_number").alias("freeway"), "direction_of_travel", "freeway_sk",
                                          F.col("created_at").alias("known_from"))
    loadable = (delivered.join(versions, then).join(pairs, ["freeway", "direction_of_travel"])
                .where("known_from <= batch_ts"))
    loadable = load.in_slices(loadable, "date_part", copies)
    first = Window.partitionBy("date_part", "slice", *load.HOUR, "station_sk").orderBy("batch_ts", "ingest_batch_id")
    loaded = loadable.withColumn("turn", F.row_number().over(first)).where("turn = 1")
    return load.fact_columns(loaded.withColumn("loaded_at", F.col("batch_ts")))


def _replace_parts(wh: StoredWarehouse, table: str, rows: DataFrame, parts: list[int] | None,
                   replace: Callable[[str, DataFrame], None]) -> None:
    """``replace`` the ``parts`` of a table with ``rows``; those without a row are emptied after the write."""
    if parts is None:
        replace(table, rows)
    elif parts:
        written, column = Observation(), F.col(load.PARTITIONS[table])
        replace(table, rows.observe(written, *[F.count_if(column == p).alias(str(p)) for p in parts]))
        for part, count in written.get.items():
            if not count:
                wh.clear(table, part)


def withdraw_batch(wh: StoredWarehouse, batch_id: str) -> DataFrame:
    """Take a batch out of the warehouse and restore what the others say about its station-hours.

    Returns one row per station-hour that showed the batch's values: what was
    there, and what took its place. The batch's raw rows go last, so a run that
    died part-way can be started again; once they are gone nothing is returned.
    """
    raw = wh.read("raw")
    rest, own = raw.where(F.col("ingest_batch_id") != batch_id), raw.where(F.col("ingest_batch_id") == batch_id)
    staged, facts = load.batch_partitions(own, wh.grain)
    report = materialise(_withdrawn_hours(wh, raw.where(load.sample_part(wh.grain).isin(staged)), batch_id))
    if not staged:
        return report
    order = materialise(batch_times(rest))
    meta = wh.read("raw_meta").where(F.col("ingest_batch_id") != batch_id) if wh.exists("raw_meta") else None
    facts = sorted({*facts, *_parts_of_changed_stations(wh, raw, rest, order)})
    build_dimensions(wh, rest, meta, order)
    copies = wh.read("staging", every_copy=True).where(F.col("ingest_batch_id") != batch_id)
    build_facts(wh, copies, order, facts)
    for table in ("loaded_files", "raw_meta", "staging", "raw"):
        if wh.exists(table):
            wh.clear(table, batch_id)
    return report


def _withdrawn_hours(wh: StoredWarehouse, raw: DataFrame, batch_id: str) -> DataFrame:
    """Per station-hour led by the batch: its values, and those of the next latest copy of another batch."""
    hour = ["station_id", "sample_datetime"]
    best = F.max(F.struct(*LOAD_ORDER, "ingest_batch_id", "avg_speed_mph", "total_flow_veh"))
    both = raw.groupBy(*hour, F.when(F.col("ingest_batch_id") == batch_id, "own").otherwise("rest").alias("side")).agg(
        best.alias("copy")).groupBy(*hour).agg(*[F.max(F.when(F.col("side") == s, F.col("copy"))).alias(s) for s in ("own", "rest")])
    return both.where("own is not null and (rest is null or own > rest)").select(
        *hour, F.when(F.col("rest").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("rest.ingest_batch_id").alias("restored_batch"), F.col("own.avg_speed_mph").alias("old_speed"),
        F.col("own.total_flow_veh").alias("old_flow"), F.col("rest.avg_speed_mph").alias("new_speed"),
        F.col("rest.total_flow_veh").alias("new_flow"))


def _parts_of_changed_stations(wh: StoredWarehouse, raw: DataFrame, rest: DataFrame, order: DataFrame) -> list[int]:
    """Fact partitions whose rows may move to other versions, or may load or not, without the batch."""
    fields = ["station_id", "effective_from", "effective_to", "freeway", "direction_of_travel"]
    spans = [version_spans(rows, times).select(*fields) for rows, times in ((raw, batch_times(raw)), (rest, order))]
    changed = materialise(spans[0].exceptAll(spans[1]).union(spans[1].exceptAll(spans[0])))
    if changed.isEmpty():
        return []
    pairs = [s.groupBy("freeway", "direction_of_travel").agg(F.min("effective_from").alias("known_from")) for s in spans]
    moved = pairs[0].exceptAll(pairs[1]).union(pairs[1].exceptAll(pairs[0])).select("freeway", "direction_of_travel").distinct()
    readings = raw.select("station_id", "freeway", "direction_of_travel", "sample_datetime")
    touched = [readings.join(changed.select("station_id").distinct(), "station_id", "left_semi"),
               readings.join(moved, ["freeway", "direction_of_travel"], "left_semi")]
    key = reduce(DataFrame.unionByName, [t.select("sample_datetime") for t in touched]).select(
        cal.calendar_date_key(F.col("sample_datetime")).alias("date_key"))
    return [r[0] for r in key.select(load.date_part(wh.grain).alias("part")).distinct().collect()]
