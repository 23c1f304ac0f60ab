"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

Under each permutation both the smallest and the largest value of a set are
kept, so half the hash evaluations fill a signature. Texts with the same set
are one class from the start. Bands of a signature put classes in buckets. Within a
bucket the signatures tell which classes may be similar; those form groups, and
the whole shingle sets of a group decide. Tasks return links that connect their
rows, at most one for each, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shingles import mix, shingles
from roadpulse.llm.storage import stored
from roadpulse.operators.components import connected_components

# 120 permutations give 240 values: 40 bands of 6. Two sets of similarity 0.85 share no
# band with probability (1 - 0.85**6)**40, below 1e-8.
PERMUTATIONS, BANDS = 120, 40
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Rows of a bucket or group that are compared in one piece.
BLOCK = 2000
# Rows of a larger group that every block of it is compared with, on average.
REPRESENTATIVES = 20
# Values kept for estimates have 8 bits. The estimate of similar sets lies within six standard
# deviations of their similarity but for one pair in a billion.
_DEVIATIONS = 6.0


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation, as columns in turn."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(found), 4096):
        values = found[at:at + 4096, None] * _FACTORS
        values ^= values >> np.uint64(29)
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    return np.stack([low, high], axis=1).ravel()


def _band_keys(values: np.ndarray) -> np.ndarray:
    rows = values.reshape(BANDS, -1)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        key = mix(key + column)
    return key


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size and hash of the shingle set, band keys and the 8-bit signature of every text."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, words)
                if not len(found):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                values = signature(found)
                whole = int(mix(np.array([mix(found).sum() + np.uint64(len(found))]))[0].view(np.int64))
                rows.append((doc_id, len(found), whole, _band_keys(values).view(np.int64),
                             mix(values).astype(np.uint8).tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "bands", "marks"])
            yield out.astype({"doc_id": "Int64", "set_hash": object})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_hash long, bands array<long>, marks binary")


def _grow(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest member of each member's component; ``alike`` tells which of some members match one.

    A member is compared only with those that no component has taken yet.
    """
    lead = np.full(size, -1)
    free = np.arange(size)
    while len(free):
        first, free = free[0], free[1:]
        lead[first], waiting = first, [first]
        while waiting and len(free):
            taken = alike(waiting.pop(), free)
            lead[free[taken]] = first
            waiting += free[taken].tolist()
            free = free[~taken]
    return lead


def in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal the rows of groups (group, members, node) to units of at most about BLOCK rows.

    A group of up to BLOCK rows is one unit. A larger one is cut into blocks,
    and a few of its rows, the representatives, join every block, so that clear
    copies are linked across blocks at once.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    cut = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    everywhere = F.pmod(F.xxhash64("node", F.lit("representative")), F.col("members")) < REPRESENTATIVES
    met = F.when((blocks > 1) & everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("block"))
    return cut.withColumn("met", F.explode(met)).withColumn("unit", F.xxhash64(group, "met")).drop("block", "met")


def across_blocks(rows: DataFrame, group: str, known: DataFrame) -> DataFrame:
    """Deal what ``in_blocks`` left open in large groups to units of at most about 2 * BLOCK rows.

    ``known`` holds the components (node, component) found so far. Rows of a
    group's largest component need not meet each other again; all others meet
    every row of their group.
    """
    large = rows.where(F.col("members") > BLOCK).join(known, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    sizes = large.groupBy(group, "component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy(group).agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"))
    main = main.where("main.size < all").select(
        group, F.col("main.component").alias("main"), F.ceil(F.col("main.size") / BLOCK).cast("int").alias("mains"),
        F.ceil((F.col("all") - F.col("main.size")) / BLOCK).cast("int").alias("others"))
    other = F.col("component") != F.col("main")
    digest = F.xxhash64("node")
    cut = large.join(main, group).withColumn("block", F.when(other, F.pmod(digest, "others")).otherwise(
        F.col("others") + F.pmod(digest, "mains")).cast("int"))
    last = F.when(other, F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1
    met = cut.withColumn("met", F.explode(F.sequence(F.lit(0), last))).where("block <> met")
    return met.withColumn("unit", F.xxhash64(group, F.least("block", "met"), F.greatest("block", "met"))).drop(
        "component", "main", "mains", "others", "block", "met")


def chunked(dealt: DataFrame, count: int, rows_each: int) -> DataFrame:
    """Add ``chunk``, the units that share a task's memory: small groups together, a part of a large one alone."""
    small = F.pmod("unit", F.lit(max(1, count // rows_each)))
    return dealt.withColumn("chunk", F.when(F.col("members") > BLOCK, F.col("unit")).otherwise(small))


def _all_links(rows: DataFrame, group: str, label: str, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all alike rows of each group; ``link`` finds those of dealt rows."""
    links = link(in_blocks(rows, group))
    if rows.where(F.col("members") > BLOCK).isEmpty():
        return links
    known = connected_components(links, label)
    return known.select(F.col("component").alias("left"), F.col("node").alias("right")).unionByName(
        link(across_blocks(rows, group, known)))


def _links(rows: pd.DataFrame, compare: Callable[[pd.DataFrame], Callable]) -> pd.DataFrame:
    """Each node of a unit with the smallest node it is connected to there."""
    rows = rows.sort_values(["unit", "node"], ignore_index=True)
    nodes = rows["node"].to_numpy()
    cuts = np.flatnonzero(np.diff(rows["unit"].to_numpy())) + 1
    lead = np.arange(len(rows))
    alike = compare(rows)
    for start, stop in zip(np.append(0, cuts), np.append(cuts, len(rows))):
        if stop - start > 1:
            lead[start:stop] = start + _grow(stop - start, lambda i, them: alike(start + i, start + them))
    linked = np.flatnonzero(nodes[lead] != nodes)
    return pd.DataFrame({"left": nodes[lead[linked]], "right": nodes[linked]})


def candidate_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between classes of a bucket whose signatures look similar enough.

    ``members`` holds (band, members, node, n_shingles, marks).
    """
    share = percent / 100
    least = share - _DEVIATIONS * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5

    def by_marks(rows: pd.DataFrame) -> Callable:
        marks = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), -1)
        sizes = rows["n_shingles"].to_numpy()

        def alike(one: int, them: np.ndarray) -> np.ndarray:
            fits = 100 * np.minimum(sizes[them], sizes[one]) >= percent * np.maximum(sizes[them], sizes[one])
            return fits & ((marks[them] == marks[one]).mean(axis=1) >= least)
        return alike

    count = members.count()

    def link(dealt: DataFrame) -> DataFrame:
        return chunked(dealt, count, 20_000).select("chunk", "unit", "node", "n_shingles", "marks").groupBy(
            "chunk").applyInPandas(lambda rows: _links(rows, by_marks), "left long, right long").distinct()

    return _all_links(members, "band", "near-candidates", link)


def confirmed_links(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all texts of a group whose whole shingle sets are similar enough.

    ``groups`` holds (group, members, node) and ``texts`` (node, text);
    100 * intersection >= percent * union.
    """
    def by_sets(rows: pd.DataFrame) -> Callable:
        found = [shingles(t, words) for t in rows["text"]]
        sizes = np.fromiter(map(len, found), np.int64, len(found))

        def alike(one: int, them: np.ndarray) -> np.ndarray:
            out = np.zeros(len(them), bool)
            fits = np.flatnonzero((100 * np.minimum(sizes[them], sizes[one]) >= percent * np.maximum(sizes[them], sizes[one]))
                                  & (sizes[them] > 0))
            if len(fits):
                others = np.concatenate([found[i] for i in them[fits]])
                at = np.minimum(np.searchsorted(found[one], others), sizes[one] - 1)
                begin = np.cumsum(sizes[them[fits]]) - sizes[them[fits]]
                common = np.add.reduceat((found[one][at] == others).astype(np.int64), begin)
                out[fits] = 100 * common >= percent * (sizes[one] + sizes[them[fits]] - common)
            return out
        return alike

    count = groups.count()

    def link(dealt: DataFrame) -> DataFrame:
        placed = chunked(dealt, count, 2_000).select("chunk", "unit", "node")
        return texts.join(placed, "node").select("chunk", "unit", "node", "text").groupBy("chunk").applyInPandas(
            lambda rows: _links(rows, by_sets), "left long, right long")

    return _all_links(groups, "group", "near-links", link)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links of at least ``percent`` % similar shingle sets.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable) and
    kept (doc_id is the component's). Texts without words, null or empty, are
    linked with nothing. A doc_id is one node of the graph, however many rows
    it has; rows without one are components of their own. An empty table gives
    an empty result; other columns are not read.
    """
    signed = stored(signatures(docs, words), "near-signatures")
    # One class for each distinct shingle set, named by the smallest doc_id that has it.
    classes = stored(signed.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("node")), "near-classes")
    nodes = stored(signed.join(classes, "set_hash").where("doc_id = node").dropDuplicates(["set_hash"]).select(
        "node", "n_shingles", "bands", "marks"), "near-nodes")
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(buckets.join(shared, "band").join(nodes.select("node", "n_shingles", "marks"), "node"), "near-buckets")

    # Classes that may be connected form groups; the whole texts of each group decide.
    groups = connected_components(candidate_links(members, percent), "near-candidates")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    groups = stored(groups.join(sizes, "component").select("node", F.col("component").alias("group"), "members"), "near-groups")
    links = confirmed_links(groups, docs.select(F.col("doc_id").alias("node"), "text"), words, percent)
    # Texts that share a set are linked through their class.
    parts = connected_components(links, "near-links")

    resolved = stored(classes.join(parts, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("component_id")), "near-resolved")
    return signed.join(resolved, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows are numbered in the order of their ids and compared by that number, so
    rows without an id or with a repeated one are told apart. The smallest id
    of a group stays.
    """
    rows = docs.select(F.struct("*").alias("row")).orderBy(F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text"))
    rows = stored(rows.withColumn("number", F.monotonically_increasing_id()), "near-rows")
    marks = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), words, percent)
    dropped = stored(marks.where("not kept").select(F.col("doc_id").alias("number")), "near-dropped")
    return rows.join(dropped, "number", "left_anti").select("row.*")
