"""Exact top-k search by inner product, block at a time with pruning.

Vectors lie in blocks of neighbouring ids. A block knows the largest and the
smallest value of every dimension, which bound the score of any query in it.
Each query visits blocks from the highest bound down, scores whole blocks
through their matrices, and stops when no bound reaches its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored

# Rows of a block, rows that one task searches, and queries that it answers.
BLOCK_ROWS = 256
GROUP_ROWS = 16_384
QUERY_ROWS = 2_048


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and whole-number components floor(scale * x) of vectors fit for scoring.

    Vectors that are null or empty, hold a null or a value that is not finite,
    or have no vec_id take no part.
    """
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0)).where(~bad).select(
        "vec_id", whole.alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as followed by zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of a group for each query; ties go to the smaller id."""
    width = max(queries["vector"].map(len).max(), rows["vector"].map(len).max())
    rows = rows.sort_values("vec_id")
    ids, data, wanted = rows["vec_id"].to_numpy(), _matrix(rows["vector"], width), _matrix(queries["vector"], width)
    if np.abs(data).max() * np.abs(wanted).max() * width >= 2.0**53:  # floats would round
        data, wanted = data.astype(np.int64), wanted.astype(np.int64)
    starts = np.arange(0, len(data), BLOCK_ROWS)
    high, low = np.maximum.reduceat(data, starts), np.minimum.reduceat(data, starts)
    bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.zeros(0, data.dtype), np.zeros(0, np.int64))] * len(queries)
    kth = np.full(len(queries), -np.inf)
    active = np.arange(len(queries))
    own = queries["vec_id"].to_numpy()
    for turn in range(len(starts)):
        # Each query's turn-th block; those whose bound is below their k-th score are done.
        active = active[bounds[active, order[active, turn]] >= kth[active]]
        if not len(active):
            break
        visited = order[active, turn]
        for block in np.unique(visited):
            who = active[visited == block]
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = wanted[who] @ data[part].T
            for query, score in zip(who, scores):
                fits = np.flatnonzero((score >= kth[query]) & (ids[part] != own[query]))
                if not len(fits):
                    continue
                s = np.concatenate([best[query][0], score[fits]])
                i = np.concatenate([best[query][1], ids[part][fits]])
                top = np.lexsort((i, -s))[:k]
                best[query] = s[top], i[top]
                if len(top) == k:
                    kth[query] = s[top[-1]]
    return pd.DataFrame({"query_id": np.repeat(own, [len(i) for _, i in best]),
                         "vec_id": np.concatenate([i for _, i in best]).astype(np.int64),
                         "score": np.concatenate([s for s, _ in best]).astype(np.int64)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query: query_id, rank, vec_id, score.

    Both inputs hold (vec_id, vector) with whole-number components. A query
    never meets rows with its own vec_id; queries that repeat a vec_id are
    answered once. Every chunk of queries meets every group of rows in a task
    of its own, so a task's memory does not grow with the tables. Queries
    without any candidate have no rows.
    """
    vectors = stored(vectors, "search-vectors")
    queries = stored(queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), "search-queries")
    groups = max(1, -(-vectors.count() // GROUP_ROWS))
    chunks = max(1, -(-queries.count() // QUERY_ROWS))
    if groups == 1:
        bounds = []
    else:  # neighbouring ids share a group
        bounds = vectors.approxQuantile("vec_id", [i / groups for i in range(1, groups)], 0.1 / groups)
    group = sum((F.col("vec_id") > b).cast("int") for b in sorted(set(bounds))) if bounds else F.lit(0)
    rows = vectors.withColumn("group", group).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    asked = queries.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search(asked, rows, k)

    found = asked.groupBy("chunk", "group").cogroup(rows.groupBy("chunk", "group")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
