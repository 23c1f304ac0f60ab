"""A corpus on its way to training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; ``run``
writes every stage's result to the shared checkpoint folder and reads it back
for the next one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import exact_dedup, mixing, near_dedup, queries, toxicity
from roadpulse.llm.storage import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.keep_clean(docs, queries.toxicity_model(spark, folder), queries.TOXIC_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.keep_one_each(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of the sources takes them."""
    # The row travels whole in one column, so its names never meet those of the mix.
    rows = docs.select("doc_id", "source", queries.word_count().alias("size"), F.struct("*").alias("row"))
    return mixing.repeat_rows(mixing.mix(rows)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return queries.pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
