"""Mix sources to target weights by dependent (pivotal) rounding of copy numbers.

Every document of a source has the same expected number of copies, the
source's target size over its own. The whole part is certain; the fractional
parts are rounded in pairs: words move at random between two documents until
one of them is taken whole or not at all, so a source's total stays put. Groups
of bounded size are rounded side by side, each leaves at most one document
open, and the open ones of many groups meet in the next round. A source's very
last open document is taken or left, whichever is nearer to the target.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.storage import stored

# Documents and words that one rounding group holds on average.
GROUP_ROWS = 4096
GROUP_WORDS = 4_000_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Size, number of rows and target of every source.

    Sources in order of code point, null last, weigh ``weights`` in turn and
    share ``share`` times the total size. No target exceeds ``limit`` times its
    source's size; what is above goes to the others by weight. ``sizes`` holds
    (source, size); the work after the first sum is on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("source_rows"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (number % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("number", number).withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * float(limit))
    # Sources reach their limit in order of limit over weight; ``level`` is the size per
    # unit of weight if the sources before this one are full and the others are not.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everywhere = Window.partitionBy()
    budget = F.sum("source_size").over(everywhere) * float(share)
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (budget - full) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.coalesce(F.max(fits).over(everywhere), F.lit(float("inf")))
    return levels.withColumn("final", level).select(
        "source", "number", "source_size", "source_rows",
        F.least("most", F.col("final") * F.col("weight")).alias("target"))


def _round_group(part: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fractions after rounding: 0 or 1 for all but at most one document."""
    part, sizes = part.tolist(), size.tolist()
    luck, held = rng.random(len(part)).tolist(), -1
    for i, words in enumerate(sizes):
        if not 0 < part[i] < 1:
            continue
        if not words:  # weighs nothing: rounded alone
            part[i] = float(luck[i] < part[i])
            continue
        if held < 0:
            held = i
            continue
        other = sizes[held]
        gain = min((1 - part[held]) * other, part[i] * words)  # words that may move to ``held``
        loss = min(part[held] * other, (1 - part[i]) * words)
        moved = gain if luck[i] * (gain + loss) < loss else -loss
        part[held] = _settled(part[held] + moved / other)
        part[i] = _settled(part[i] - moved / words)
        if 0 < part[i] < 1:
            held = i
        elif not 0 < part[held] < 1:
            held = -1
    return np.array(part)


def _settled(part: float) -> float:
    return 0.0 if part < 1e-9 else 1.0 if part > 1 - 1e-9 else part


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
        seed: int = 0) -> DataFrame:
    """Every input row with source_size, target and copies, the times the mix takes it.

    ``docs`` needs doc_id, source and size (words, null counts as 0); all other
    columns pass through; they must not have the names that the mix gives. Copies times size add up to each source's target but
    for one document. The same rows give the same result whatever their order
    or partitions. A null source is a source of its own; a source without words
    has target 0 and copies 0; rows repeated whole are rounded like any others.
    """
    docs = docs.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    targets = stored(source_targets(docs.select("source", "size"), weights, share, limit), "mix-targets")
    groups = F.greatest(F.ceil(F.col("source_rows") / GROUP_ROWS), F.ceil(F.col("source_size") / GROUP_WORDS))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    renamed = targets.withColumnRenamed("source", "__source")
    open_rows = docs.join(renamed, docs.source.eqNullSafe(renamed["__source"])).withColumns({
        "copies": F.floor(rate).cast("long"), "part": rate - F.floor(rate),
        "group": F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups)}).drop("__source", "source_rows")
    schema = open_rows.schema
    most = int(targets.select(F.max(groups)).first()[0] or 1)
    done = []
    for level in range(64):
        rounded = open_rows.groupBy("number", "group").applyInPandas(_rounder(seed, level), schema)
        last = most <= 1
        if last:
            rounded = rounded.withColumn("part", F.round("part"))
            done.append(rounded)
            break
        # Both readings below start from the written rows, which are rounded once.
        rounded = stored(rounded, "mix-level")
        done.append(rounded.where("part = 0"))
        open_rows = rounded.where("part > 0").withColumn("group", F.floor(F.col("group") / GROUP_ROWS))
        most = -(-most // GROUP_ROWS)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.withColumn("copies", F.col("copies") + F.col("part").cast("long")).drop(
        "part", "group", "number")


def _rounder(seed: int, level: int):
    def rounder(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng(zlib.crc32(f"{seed} {level} {key}".encode()))
        part = _round_group(rows["part"].to_numpy(), rows["size"].to_numpy(), rng)
        taken = part == 1
        return rows.assign(copies=rows["copies"] + taken, part=np.where(taken, 0.0, part))
    return rounder


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row of a mix as often as its copies say, without the columns of the mix."""
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).where(
        "copies > 0").drop("__copy", "copies", "size", "source_size", "target")
