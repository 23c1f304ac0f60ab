"""Station attributes, metadata snapshots, the versioned station dimension
and the freeway dimension.

A station's tracked attributes (freeway, direction, district, lane type) come
from its latest reading over all history, so an old backfill loaded late
cannot revert a station. Metadata snapshots only enrich current versions in
place; they never create a station or a version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.labels import freeway_label, station_placeholder_name
from roadpulse.operators.dedupe import latest_per_key
from roadpulse.schemas import ENRICHED_COLUMNS, META_COLUMNS, TRACKED_ATTRIBUTES

# Null stand-ins used when comparing attributes: numbers compare null as -1,
# text compares null as the empty string.
NUMERIC_NULL = -1
TEXT_NULL = ""


def latest_station_attributes(deduped: DataFrame) -> DataFrame:
    """One row per station: attributes of its latest reading, first/last seen, hours.

    ``deduped`` holds one row per station-hour, so the latest reading is unique.
    """
    latest = F.max(F.struct(F.col("sample_datetime"),
                            *[F.col(c) for c in TRACKED_ATTRIBUTES])).alias("_l")
    agg = deduped.groupBy("station_id").agg(
        latest,
        F.min("sample_datetime").alias("first_seen"),
        F.max("sample_datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("hours"))
    return agg.select("station_id", *[F.col(f"_l.{c}").alias(c) for c in TRACKED_ATTRIBUTES],
                      "first_seen", "last_seen", "hours")


def current_attributes_from_raw(raw: DataFrame) -> DataFrame:
    """One row per station: tracked attributes of its latest reading, straight from raw rows.

    The deduplicated row of a station's latest hour is the raw row with the
    greatest (hour, load time, file, line), so no deduplication is needed: the
    aggregation combines map-side to one row per station per task, and the
    shuffle carries at most that.
    """
    order = ["sample_datetime", "ingest_ts", "file_name", "file_row_number"]
    latest = F.max(F.struct(*[F.col(c) for c in order],
                            *[F.col(c) for c in TRACKED_ATTRIBUTES])).alias("_l")
    return (raw.groupBy("station_id").agg(latest)
            .select("station_id", *[F.col(f"_l.{c}").alias(c) for c in TRACKED_ATTRIBUTES]))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per station: its latest snapshot (date, then load time, then file) and
    the number of distinct snapshot dates."""
    payload = ["meta_effective_date"] + META_COLUMNS[1:]
    picked = latest_per_key(snapshots, ["station_id"],
                            ["meta_effective_date", "ingest_ts", "file_name"], payload)
    counts = snapshots.groupBy("station_id").agg(
        F.countDistinct("meta_effective_date").alias("snapshots"))
    return picked.join(counts, "station_id")


def comparable(c: str, side: str = "") -> Column:
    """Attribute ``c`` of the columns prefixed by ``side``, with null as -1 or ''."""
    col = F.col(f"{side}{c}")
    if c in ("direction_of_travel", "lane_type", "station_type"):
        return F.coalesce(col, F.lit(TEXT_NULL))
    return F.coalesce(col, F.lit(NUMERIC_NULL))


def attributes_changed(old_prefix: str, new_prefix: str,
                       attrs: list[str] = TRACKED_ATTRIBUTES) -> Column:
    """True when any tracked attribute differs; null compares as -1 or ''."""
    cond = F.lit(False)
    for c in attrs:
        cond = cond | (comparable(c, old_prefix) != comparable(c, new_prefix))
    return cond


def changed_station_attributes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stations present in both whose tracked attributes differ, with old and new values."""
    b = before.select("station_id", *[F.col(c).alias(f"old_{c}") for c in TRACKED_ATTRIBUTES])
    a = after.select("station_id", *[F.col(c).alias(f"new_{c}") for c in TRACKED_ATTRIBUTES])
    cols = ["station_id"]
    for c in TRACKED_ATTRIBUTES:
        cols += [f"old_{c}", f"new_{c}"]
    return b.join(a, "station_id").filter(attributes_changed("old_", "new_")).select(*cols)


def enrich_stations(stations: DataFrame, snapshot: DataFrame, which: Column | None = None) -> DataFrame:
    """Overwrite metadata of ``stations`` from their latest ``snapshot`` row.

    Latitude, longitude, length, lanes, postmiles, county and city are copied,
    nulls included; the name changes only when the snapshot has one. Stations
    without a snapshot keep what they had, and so do rows for which ``which`` is
    not true. Snapshot-only stations are ignored.
    """
    snap = snapshot.select("station_id", F.lit(True).alias("_matched"),
                           *[F.col(c).alias(f"_s_{c}") for c in ENRICHED_COLUMNS + ["station_name"]])
    joined = stations.join(snap, "station_id", "left")
    matched = F.col("_matched").isNotNull() & (F.lit(True) if which is None else which)
    out = []
    for c in stations.columns:
        if c in ENRICHED_COLUMNS:
            out.append(F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "station_name":
            out.append(F.coalesce(F.when(matched, F.col("_s_station_name")), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def standin_station_dimension(attrs: DataFrame) -> DataFrame:
    """Current stations built from readings alone: placeholder name, no metadata."""
    return attrs.select(
        "station_id",
        station_placeholder_name(F.col("station_id")).alias("station_name"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("latitude", "decimal(9,6)"), ("longitude", "decimal(9,6)"),
            ("length_mi", "decimal(6,3)"), ("lane_count", "int"), ("state_pm", "string"),
            ("abs_pm", "decimal(8,3)"), ("county_id", "int"), ("city_id", "bigint")]])


def freeway_pairs(current_stations: DataFrame) -> DataFrame:
    """Freeway and direction pairs of current stations, with a label and the smallest district."""
    pairs = (current_stations
             .filter(F.col("freeway").isNotNull() & F.col("direction_of_travel").isNotNull())
             .groupBy("freeway", "direction_of_travel")
             .agg(F.min("district").alias("district")))
    return pairs.select(
        F.col("freeway").alias("freeway_number"), "direction_of_travel",
        freeway_label(F.col("freeway"), F.col("direction_of_travel")).alias("freeway_label"),
        "district")


def number_rows(df: DataFrame, order: list[str], start: Column | int = 0,
                name: str = "sk") -> DataFrame:
    """Give each row a unique key ``start + row_number()`` in ``order``.

    Used only on dimension rows (stations, versions, freeway pairs), never on facts.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + start).cast("bigint"))
