"""Repairs conversations whose turns are missing, repeated, cut off or under a wrong role.

Turns are put in order once, over range partitions, so that one endless
conversation spreads over many tasks. Only two characters of each turn then meet
in one row per conversation, where ``role_parser`` finds the cheapest repair;
its edits go back to the turns, and no texts are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.role_parser import MUST_GO, SOUND, TRUNCATED, illegal_neighbours, repair_roles, with_roles
from roadpulse.llm.storage import stored

_BLOCK_BITS = 12  # turns that meet before a conversation does: 4096 at most


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of the repaired conversations.

    ``turns`` has conv_id, turn, role and text; other columns are not read. A
    conversation is ordered by turn, nulls first, then by role and text. A null
    role or text counts as one space. A turn has one fault at most: ``blank`` (nothing but white space),
    ``duplicate`` (the same role and text came earlier) or ``truncated`` (no
    closing ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted.

    The report has conv_id, gaps (turn numbers missing between the first and the
    last), the faults, illegal (turns that may not follow the one before), cost and
    audit (one letter for each edit). The repaired turns have conv_id, place and
    step (their order), edit, role and text. Without turns both are empty.
    """
    ordered = stored(_in_order(turns), "ordered-turns")
    conversations = stored(_parsed(_marked(ordered)), "repaired-roles")
    report = conversations.join(_gaps(turns), F.col("conv_id").eqNullSafe(F.col("of_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.regexp_replace(F.array_join("edits", ""), "[ua ]", "").alias("audit"))
    return report, _edited(ordered, conversations)


def _in_order(turns: DataFrame) -> DataFrame:
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    # The start of the text orders as the text does and keeps the sampled range bounds short.
    return (rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .withColumn("place", F.monotonically_increasing_id()))


def _marked(ordered: DataFrame) -> DataFrame:
    """Each turn's role initial and state as two characters, and its fault."""
    first = (ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    small = ordered.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return small.join(first, "place", "left").withColumn("fault", fault).select(
        "conv_id", "place", "fault", F.concat(
            F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?"),
            F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), MUST_GO).otherwise(SOUND)
        ).alias("mark"))


def _parsed(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults, cost and edits, the latter by block of turns."""
    faults = ["blank", "duplicate", "truncated"]
    blocks = marked.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS)).agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "mark"))).alias("marks"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults])
    whole = blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.array_join("marks.mark", "").alias("marks")))).alias("blocks"),
        *[F.sum(f).alias(f) for f in faults])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for blocks in batch.pop("blocks"):
                turns = "".join(b["marks"] for b in blocks)
                cost, edits = repair_roles(turns)
                edits, parts, at = with_roles(turns, edits), [], 0
                for b in blocks:
                    size = len(b["marks"]) // 2
                    parts.append(" ".join(edits[at:at + size]))
                    at += size
                found.append((illegal_neighbours(turns), cost, [b["place"] for b in blocks], parts))
            columns = pd.DataFrame(found, columns=["illegal", "cost", "places", "edits"], index=batch.index)
            yield pd.concat([batch, columns], axis=1)

    # The key travels as text: pandas has no whole numbers beside nulls.
    found = whole.select(F.col("conv_id").cast("string").alias("conv_id"), *faults, "blocks").mapInPandas(
        parse, "conv_id string, blank long, duplicate long, truncated long, illegal long, cost long, "
               "places array<long>, edits array<string>")
    return found.withColumn("conv_id", F.col("conv_id").cast(marked.schema["conv_id"].dataType))


def _gaps(turns: DataFrame) -> DataFrame:
    numbers = turns.groupBy(F.col("conv_id").alias("of_conv"), "turn").agg(F.lit(1))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbers.groupBy("of_conv").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))


def _edited(ordered: DataFrame, conversations: DataFrame) -> DataFrame:
    """The turns that stay, get another role or are inserted, in their order."""
    edits = (conversations.select(F.inline(F.arrays_zip("places", "edits")))
             .select("places", F.posexplode(F.split("edits", " ")))
             .select((F.col("places") + F.col("pos")).alias("place"), F.col("col").alias("edits")))
    written = F.regexp_extract_all("edits", F.lit("[KD]|[RI][ua]"), F.lit(0))
    steps = edits.join(ordered, "place").select("conv_id", "place", F.posexplode(written).alias("step", "edit"), "role", "text")
    role = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant").otherwise(F.col("role"))
    return steps.where("edit <> 'D'").select(
        "conv_id", "place", "step", F.substring("edit", 1, 1).alias("edit"), role.alias("role"),
        F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))
