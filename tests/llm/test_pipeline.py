"""The stages of the corpus pipeline one after another."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    r = random.Random(9)
    text = lambda n: " ".join(f"w{r.randrange(900)}" for _ in range(n))
    rows = [(i, text(40), "en", f"s{i % 3}", 0, "x", 1.5) for i in range(120)]
    copy = rows[7][1]
    rows += [(200, copy.upper(), "en", "s0", 0, "x", 1.5), (201, copy + " w1", "en", "s0", 0, "x", 1.5),
             (202, None, None, None, None, None, None)]
    # Two columns share names with columns of the mix.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, size string, target double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path)).checkpoint()
        assert seen.columns == docs.columns, name
        if name == "near dedup":
            ids = {x.doc_id for x in seen.collect()}
            assert set(range(120)) - {7} <= ids and len(ids & {7, 200, 201}) == 1
    pieces = corpus_pipeline.STAGES[-1][1](spark, seen, str(tmp_path))
    assert pieces.where("ids is null or octet_length(ids) <> 4 * length").isEmpty()
    assert pieces.agg(F.countDistinct("doc_id")).first()[0] == seen.select("doc_id").where("doc_id is not null").distinct().count()
