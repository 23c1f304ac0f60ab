"""Exact deduplication of documents against an immutable snapshot.

Texts are equal when identical after lower-casing A-Z. A snapshot keeps one row
per distinct text (its exact buckets) and a static filter per shard of digests.
An incoming batch is grouped by digest first, so repeated texts of the batch
meet before anything else is read; its distinct digests are screened by the
filters, and only those that pass join the exact buckets, where the texts
themselves are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import fuse_filter
from roadpulse.llm.storage import ascii_lower, stored
from roadpulse.operators.joins import broadcast_if_small

# Distinct digests of one filter: about 0.3 MB of filter, far below a task's memory.
KEYS_PER_SHARD = 250_000


def text_digests(docs: DataFrame) -> DataFrame:
    """Id and SHA-256 (lowercase hex) of every normalised text; null counts as empty."""
    return docs.select("doc_id", F.sha2(F.encode(ascii_lower(F.col("text")), "UTF-8"), 256)
                       .alias("text_sha256"))


def _groups(digests: DataFrame) -> DataFrame:
    """One row per distinct text: the largest id and the number of rows."""
    return digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _keyed(groups: DataFrame, shards: int) -> DataFrame:
    """Add the 64-bit filter key of a digest and the shard that holds it."""
    key = F.xxhash64("text_sha256")
    return groups.withColumn("key", key).withColumn("shard", F.pmod(key, F.lit(shards)))


def build_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One static filter per shard over the distinct digests of a snapshot."""
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        keys = shard["key"].to_numpy().view(np.uint64)
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "filter": [fuse_filter.build(keys)]})

    return _keyed(groups, shards).select("shard", "key").groupBy("shard").applyInPandas(
        build, "shard long, filter binary")


def screen(incoming: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The distinct digests of a batch that may be in the snapshot (no false negatives)."""
    def probe(batch: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if batch.empty or held.empty:
            return batch[:0][["text_sha256"]]
        found = fuse_filter.contains(held["filter"].iloc[0], batch["key"].to_numpy().view(np.uint64))
        return batch.loc[found, ["text_sha256"]]

    return (_keyed(incoming, shards).select("shard", "key", "text_sha256").groupBy("shard")
            .cogroup(filters.groupBy("shard")).applyInPandas(probe, "text_sha256 string"))


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The digests of ``pairs`` whose texts (of left_id and right_id) are equal byte by byte."""
    small = broadcast_if_small(pairs)

    def texts(side: str) -> DataFrame:
        return docs.select("doc_id", "text").join(small, F.col("doc_id").eqNullSafe(F.col(side))).select(
            "text_sha256", ascii_lower(F.col("text")).alias("text"))

    return texts("left_id").join(texts("right_id"), ["text_sha256", "text"]).select(
        "text_sha256").distinct()


def merge_batch(snapshot: DataFrame, incoming: DataFrame, docs: DataFrame) -> DataFrame:
    """The groups of equal texts of a snapshot and a new batch together.

    ``snapshot`` and ``incoming`` hold (text_sha256, keep_id, group_size), one
    row per distinct text; ``docs`` holds the texts of both. Raises ValueError
    if two different texts share a digest.
    """
    shards = max(1, -(-max(snapshot.count(), incoming.count()) // KEYS_PER_SHARD))
    filters = stored(build_filters(snapshot, shards), "dedup-filters")
    passed = screen(incoming, filters, shards)
    met = stored(
        incoming.join(passed, "text_sha256", "left_semi").join(
            snapshot.select("text_sha256", F.col("keep_id").alias("right_id")), "text_sha256")
        .select("text_sha256", F.col("keep_id").alias("left_id"), "right_id",
                F.col("group_size").alias("more")), "dedup-matches")
    if same_bytes(met, docs).count() != met.count():
        raise ValueError("Two different texts share a SHA-256 digest")
    grown = snapshot.join(met, "text_sha256", "left").select(
        "text_sha256", F.greatest("keep_id", "left_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("more", F.lit(0))).alias("group_size"))
    return grown.unionByName(incoming.join(met, "text_sha256", "left_anti"))


def exact_dedup(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays for its text.

    One half of the documents (by hash of the id) forms the snapshot, the other
    arrives as a batch. Returns doc_id, keep_id, group_size, kept and
    text_sha256, one row per input row. Of equal texts the largest doc_id
    stays; a null id counts as smaller than any other. Rows repeated whole share
    their id and are all marked kept (``drop_duplicates`` returns one of them).
    An empty table gives an empty result; columns besides doc_id and text are
    not read.
    """
    digests = stored(text_digests(docs).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(2))),
                     "dedup-digests")
    snapshot = stored(_groups(digests.where("batch = 0")), "dedup-snapshot")
    incoming = stored(_groups(digests.where("batch = 1")), "dedup-batch")
    groups = stored(merge_batch(snapshot, incoming, docs), "dedup-groups")
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document for each distinct text, with all its columns."""
    marks = stored(exact_dedup(docs), "dedup-marks")
    dropped = marks.where("not kept").select("doc_id", "text_sha256").distinct()
    repeated = marks.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    digest = F.sha2(F.encode(ascii_lower(F.col("text")), "UTF-8"), 256)

    def same_row(other: DataFrame):
        return docs.doc_id.eqNullSafe(other.doc_id) & (digest == other.text_sha256)

    dropped = broadcast_if_small(stored(dropped, "dedup-dropped"))
    repeated = broadcast_if_small(stored(repeated, "dedup-repeated"))
    stay = docs.join(dropped, same_row(dropped), "left_anti")
    once = stay.join(repeated, same_row(repeated), "left_anti")
    again = stay.join(repeated, same_row(repeated), "left_semi").withColumn("__digest", digest)
    return once.unionByName(again.dropDuplicates(["__digest"]).drop("__digest"))
