"""Token ids of a corpus as binary segments with random access to every token.

A stored corpus is a folder of Parquet files. Each row is a segment: documents
in ascending order of doc_id, their offsets, and their ids as directly
addressable codes. Spark's writer commits the files, so a lost executor leaves
no half-written segment behind, and they can lie in any store Spark reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.direct_codes import Codes, encode
from roadpulse.llm.words import word_encoder

# Tokens after which a segment is closed; one longer document has a segment of its own.
SEGMENT_TOKENS = 500_000
SEGMENT_SCHEMA = ("shard long, segment long, segment_tokens long, doc_ids array<long>, "
                  "doc_offsets array<long>, codes binary")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode every text, append ``end_id`` and write the ids in order of doc_id.

    A null text counts as empty. Rows with equal ids follow one another in
    order of their texts; a null id comes first. Columns besides doc_id and
    text are not read. An empty table writes a folder without segments.
    """
    end = np.uint32(end_id).tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, number = TaskContext.get().partitionId(), 0
        ids, docs_in, held = [], [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for doc_id, tokens in zip(batch["doc_id"].tolist(), word_encoder(tokenizer).encode(texts)):
                ids.append(tokens + end)
                docs_in.append(None if pd.isna(doc_id) else int(doc_id))
                held += len(ids[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield _segment(shard, number, docs_in, ids)
                    number, ids, docs_in, held = number + 1, [], [], 0
        if ids:
            yield _segment(shard, number, docs_in, ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(segments, SEGMENT_SCHEMA)
     .write.option("compression", "zstd").parquet(folder))


def _segment(shard: int, number: int, doc_ids: list, ids: list[bytes]) -> pd.DataFrame:
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
    codes = encode(np.frombuffer(b"".join(ids), "<u4"))
    return pd.DataFrame({"shard": [shard], "segment": [number], "segment_tokens": [offsets[-1]],
                         "doc_ids": [doc_ids], "doc_offsets": [offsets.tolist()], "codes": [codes]})


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a stored corpus: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned
    32-bit integers, little-endian.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    # One row per written partition: few enough to be numbered in one place and broadcast.
    shards = stored.groupBy("shard").agg(F.sum("segment_tokens").alias("shard_tokens")).collect()
    starts, total = {}, 0
    for row in sorted(shards):
        starts[row.shard], total = total, total + row.shard_tokens
    from pyspark.sql import Window

    before = F.sum("segment_tokens").over(Window.partitionBy("shard").orderBy("segment"))
    inside = stored.select("shard", "segment", (before - F.col("segment_tokens")).alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, offsets = Codes(row.codes), np.asarray(row.doc_offsets)
                ids = codes.range(0, len(codes)).astype("<u4").tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), "Int64"),
                    "start": starts[row.shard] + row.before + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [ids[4 * a:4 * b] for a, b in zip(offsets, offsets[1:])]})

    return (stored.join(inside, ["shard", "segment"])
            .select("shard", "before", "doc_ids", "doc_offsets", "codes")
            .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary"))
