"""Digests of texts that lie in many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest_of_lines(lines: DataFrame, key: str, order: list[str], line: str) -> DataFrame:
    """``key`` and ``sha256`` (hex) of each key's lines in order, joined by newlines.

    Lines pass by in order and are never gathered, so a key may have any number.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sha, some = None, None, False
        for batch in batches:
            done = []
            for name, text in zip(batch["key"], batch["line"]):
                if not some or name != current:
                    if some:
                        done.append((current, sha.hexdigest()))
                    current, sha, some = name, hashlib.sha256(), True
                else:
                    sha.update(b"\n")
                sha.update(text.encode("utf-8"))
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if some:
            yield pd.DataFrame([(current, sha.hexdigest())], columns=["key", "sha256"])

    # Keys travel as text: pandas has no whole numbers beside nulls.
    rows = lines.select(F.col(key).cast("string").alias("key"), *order, F.col(line).alias("line"))
    digests = rows.repartition("key").sortWithinPartitions("key", *order).select("key", "line").mapInPandas(
        digest, "key string, sha256 string")
    return digests.select(F.col("key").cast(lines.schema[key].dataType).alias(key), "sha256")
