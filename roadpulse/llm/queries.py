"""One function per corpus job, ``job(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<table>.parquet``. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import exact_dedup as dedup
from roadpulse.llm import (conversation_repair, lexical_search, mixing, near_dedup, packing, piece_codec, repeats,
                           token_counts, token_store, top_k, toxicity)
from roadpulse.llm.digests import digest_of_lines
from roadpulse.llm.storage import read_table, stored
from roadpulse.session import fresh_scratch_folder

TOXIC_FROM = 0.7
TOKEN_LIMIT = 4096


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return dedup.exact_dedup(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def word_count():
    """Number of words of the text; white space is the space and the characters 9 to 13."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of labels.toxic that never saw the held-out third of the documents."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(
        "toxic is not null and doc_id is not null").where(~held_out()).dropDuplicates(["doc_id"])
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.train(docs.join(labels, "doc_id"))


def held_out():
    """Documents kept for measuring the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    scores = toxicity_model(spark, folder).score(read_table(spark, folder, "documents"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as directly addressable codes and read them back."""
    target = fresh_scratch_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), 2, target)
    return token_store.read_tokens(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of up to 2048 tokens, one row per piece of a document."""
    return pieces(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset", "sequence_length", "step_group")


def pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` in sequences, with their token ids."""
    return packing.pack(docs, _vocabulary("word_bpe_49k.json"), 1)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model")
                                     ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under near-equal sets of three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when repeated passages of 200 bytes go."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = stored(top_k.usable(read_table(spark, folder, "embeddings"), 1024), "search-usable")
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests."""
    model = _vocabulary("piece_bpe_32k.model")
    tokens = piece_codec.encode(read_table(spark, folder, "documents"), model)
    return piece_codec.decode(tokens, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def conversation_reports(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation."""
    report, repaired = conversation_repair.repair(turns)
    lines = repaired.select("conv_id", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = digest_of_lines(lines, "conv_id", ["place", "step"], "line").withColumnsRenamed(
        {"conv_id": "of_conv", "sha256": "repaired_sha256"})
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left").drop("of_conv")
            .fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"]))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 50)
