"""The hourly fact: keys, calendar and measures for each deduplicated reading.

A reading reaches the fact only when its own freeway and direction are set and
form a known pair (a pair on some current station). A null district loads as
district 0, which no view shows; times outside the calendar share the
unknown-date key. Measures follow :mod:`roadpulse.functions.measures`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.functions.measures import DEFAULT_LENGTH_MI, FREE_FLOW_MPH, with_measures
from roadpulse.operators.joins import broadcast_if_small
from roadpulse.schemas import FACT_COLUMNS

# Reasons a deduplicated reading is lost or hidden, in the order they are checked.
LOSS_REASONS = ["null_freeway", "unknown_pair", "no_district", "off_calendar"]


def known_pairs_of(current_stations: DataFrame) -> DataFrame:
    """Distinct non-null (freeway, direction_of_travel) pairs of current stations."""
    return (current_stations
            .filter(F.col("freeway").isNotNull() & F.col("direction_of_travel").isNotNull())
            .select("freeway", "direction_of_travel").distinct())


def flag_known_pairs(deduped: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Add ``pair_known``: the reading's own freeway and direction form a known pair.

    The pair list is one row per route and direction; it is broadcast after a
    size check, so the readings are never shuffled on this low-cardinality key.
    """
    pairs = broadcast_if_small(known_pairs.select(
        "freeway", "direction_of_travel", F.lit(True).alias("pair_known")))
    joined = deduped.join(pairs, ["freeway", "direction_of_travel"], "left")
    return joined.withColumn("pair_known", F.coalesce("pair_known", F.lit(False)))


def loss_reason(start=cal.CALENDAR_START, end=cal.CALENDAR_END):
    """First reason a flagged reading never shows in the views, or null."""
    d = F.col("sample_datetime").cast("date")
    return (F.when(F.col("freeway").isNull() | F.col("direction_of_travel").isNull(), "null_freeway")
            .when(~F.col("pair_known"), "unknown_pair")
            .when(F.col("district").isNull(), "no_district")
            .when(~d.between(F.lit(start), F.lit(end)), "off_calendar"))


def fact_rows(flagged: DataFrame, free_flow: Decimal = FREE_FLOW_MPH,
              default_length: Decimal = DEFAULT_LENGTH_MI,
              start=cal.CALENDAR_START, end=cal.CALENDAR_END) -> DataFrame:
    """Fact rows from readings flagged by :func:`flag_known_pairs`."""
    kept = flagged.filter(F.col("pair_known"))
    keyed = kept.select(
        "*",
        F.coalesce(F.col("district"), F.lit(0)).alias("_district"),
        cal.calendar_date_key(F.col("sample_datetime"), start, end).alias("date_key"),
        F.hour("sample_datetime").alias("hour_of_day"),
        F.lit(free_flow).cast("decimal(6,2)").alias("free_flow_speed_mph"),
    ).drop("district").withColumnRenamed("_district", "district")
    return with_measures(keyed, free_flow, default_length).select(*FACT_COLUMNS)
