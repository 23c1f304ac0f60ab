"""The corpus operators on small made-up rows: nulls, empty and long texts, repeated rows, no rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import (exact_dedup, licenses, mixing, near_dedup, packing, repeats, token_counts, token_store, top_k,
                           toxicity)
from roadpulse.session import fresh_scratch_folder

WORDS = [f"w{i}" for i in range(400)]
# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, size long, target string, part int"


def made_up_rows():
    r = random.Random(4)
    text = lambda n: " ".join(r.choice(WORDS) for _ in range(n))
    base, passage = text(120).split(), text(60)
    rows = [(i, text(r.randint(1, 90))) for i in range(60)]
    for i in range(60, 100):  # near copies of one text
        words = list(base)
        for _ in range(r.randint(0, 4)):
            words[r.randrange(120)] = r.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "One"), (104, "one"), (105, "ONE"), (105, "ONE"), (None, "x y z"),
             (106, text(30) + passage + text(20)), (107, passage + text(40)), (108, text(20_000))]
    return [(i, t, ["a", "b", None][k % 3], len((t or "").split()), "t", 1) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_dedup(docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_dedup(docs).collect()}
    assert {(103, 105, 4, False), (104, 105, 4, False), (105, 105, 4, True), (100, 101, 2, False), (101, 101, 2, True),
            (None, None, 1, True)} <= got
    kept = exact_dedup.drop_duplicates(docs)
    texts = [(r.text or "").lower() for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == len(set(texts)) == len({(r[1] or "").lower() for r in made_up_rows()})


@pytest.mark.parametrize("block", [2000, 7])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)  # small blocks: a large group is compared in pieces
    rows = [(r[0], r[1]) for r in made_up_rows() if r[0] is not None]
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    part = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if len(sets[a] & sets[b]) * 100 >= 85 * len(sets[a] | sets[b]) > 0 and part[rows[a][0]] != part[rows[b][0]]:
                    part[rows[a][0]] = part[rows[b][0]] = min(part[rows[a][0]], part[rows[b][0]])
                    changed = True
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, 3, 85).collect() if r.doc_id is not None}
    assert got == part


@pytest.mark.parametrize("most_of_a_part", [20_000, 1])
def test_repeated_passages_equal_brute_force(docs, most_of_a_part):
    rows = made_up_rows()
    data = [(r[1] or "").encode() for r in rows]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    expected = []
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected.append((r[0] or -1, len(d), hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[~gone])).hexdigest()))
    got = repeats.remove_repeats(docs, most_of_a_part).select(F.coalesce("doc_id", F.lit(-1)), "n_bytes", F.sha2("kept", 256))
    assert sorted(map(tuple, got.collect())) == sorted((-1 if r[0] is None else r[0], n, h) for r, (_, n, h) in zip(rows, expected))


def test_mix_reaches_targets_in_any_order(docs):
    mixed = mixing.mix(docs.drop("target"))
    rows = mixed.collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
    again = mixing.mix(docs.drop("target").repartition(7)).collect()
    key = lambda r: (r.doc_id or -1, r.text or "", r.copies)
    assert sorted(map(key, rows)) == sorted(map(key, again)) and max(r.copies for r in rows) <= 2
    assert mixing.repeat_rows(mixed).count() == sum(r.copies for r in rows)


def test_tokens_are_stored_in_order_and_read_back(spark, docs):
    folder = fresh_scratch_folder(spark, "stored-tokens")
    token_store.write_tokens(docs, tokenizer("word_bpe_49k.json"), 2, folder)
    rows = token_store.read_tokens(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r[0] for r in made_up_rows()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    assert next(bytes(r.ids) for r in rows if r.doc_id == 100) == np.array([2], "<u4").tobytes()


def test_packed_pieces_give_back_every_document(docs):
    pieces = packing.pack(docs.where("doc_id <> 105"), tokenizer("word_bpe_49k.json"), 1).orderBy("doc_id", "start").collect()
    ids, tokens = {}, {}
    for p in pieces:
        assert p.start == len(ids.get(p.doc_id, b"")) // 4
        ids[p.doc_id], tokens[p.doc_id] = ids.get(p.doc_id, b"") + bytes(p.ids), p.doc_tokens
    assert all(len(ids[i]) == 4 * tokens[i] for i in ids) and len(ids) == len({r[0] for r in made_up_rows()} - {None, 105})


def test_token_counts(docs):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert (rows[100].n_bytes, rows[100].n_tokens, rows[101].n_tokens) == (0, 0, 0)


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "GROUP_ROWS", 100)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 2)
    r = np.random.default_rng(3)
    vectors = r.normal(size=(700, 8))
    vectors[600:] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (800, [1.0, None]), (900, [float("nan")] * 8), (None, [1.0])]
    usable = top_k.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1024)
    got = [tuple(x) for x in top_k.top_k(usable, usable.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert got == expected


def test_licences_of_a_source_tree(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a.c", "int x;"), ("lib/b.c", None),
        ("lib/gpl/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("lib/gpl/x/c.c", "y"),
        ("lib/gpl/d.c", "code\nLicensed under the Apache License, Version 2.0.\nmore"),
        ("e.c", "a long story about how one might get a driving license some day")], "path string, text string")
    got = {r.path: (r.licence, r.found_in) for r in licenses.scan_licenses(files).collect()}
    assert got == {"LICENSE": ("MIT", "LICENSE"), "a.c": ("MIT", "LICENSE"), "lib/b.c": ("MIT", "LICENSE"),
                   "lib/gpl/COPYING": ("GPL-3.0", "lib/gpl/COPYING"), "lib/gpl/x/c.c": ("GPL-3.0", "lib/gpl/COPYING"),
                   "lib/gpl/d.c": ("Apache-2.0", "lib/gpl/d.c"), "e.c": ("MIT", "LICENSE")}


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Writer. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_TEXT = """Copyright (c) 2020, A. Writer. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("text, licence", [
    (MIT_TEXT, "MIT"), (BSD_TEXT, "BSD-2-Clause"), (BSD_TEXT + BSD_THIRD, "BSD-3-Clause"),
    ("words before\nAll rights reserved.\nwords after", "Proprietary"),
    ("// SPDX-License-Identifier: MPL-2.0\nint x;", "MPL-2.0"), ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
    ("Mozilla Public License Version 2.0\n====\n1. Definitions", "MPL-2.0"),
    ("The tool that we describe here is licensed under the Apache License,\n * Version 2.0, and so are all of its parts.",
     "Apache-2.0"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under CC BY 3.0.", None), ("a driving license", None)])
def test_licence_of_a_text(spark, text, licence):
    row = licenses.scan_licenses(spark.createDataFrame([("a", text, 5)], "path string, text string, doc_id long")).first()
    assert (row.licence, row.doc_id) == (licence, 5)


def test_toxicity_on_unseen_texts(spark):
    # Made-up texts: some address the reader with an insult.
    r = random.Random(6)
    rows = []
    for i in range(600):
        words = [r.choice(WORDS) for _ in range(r.randint(5, 60))]
        toxic = int(i % 4 == 0)
        if toxic:
            words[r.randrange(len(words))] = "you " + r.choice(["idiot", "id1ot", "moron", "loser"])
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 400"))
    scored = {x.doc_id: x.score for x in model.score(table.where("doc_id >= 400")).collect()}
    right = [(scored[i] >= 0.7) == bool(t) for i, _, t in rows if i >= 400]
    assert sum(right) / len(right) > 0.95


def test_no_task_holds_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 200)
    rows = spark.range(20_000).selectExpr("id as node", "7 as group", "20000L as members")
    dealt = near_dedup.chunked(near_dedup.in_blocks(rows, "group"), 20_000, 2_000)
    sizes = [r["count"] for r in dealt.groupBy("chunk").count().collect()]
    assert max(sizes) < 400 and sum(sizes) < 30_000
    # All but 50 rows are linked by now: these meet every other row once, in parts.
    known = spark.range(50, 20_000).selectExpr("id as node", "50L as component")
    left = near_dedup.chunked(near_dedup.across_blocks(rows, "group", known), 20_000, 2_000).select("node", "chunk").cache()
    assert max(r["count"] for r in left.groupBy("chunk").count().collect()) < 600
    met = left.where("node < 50").alias("a").join(left.alias("b"), "chunk").select("a.node", "b.node").distinct()
    assert met.count() == 50 * 20_000


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    # Made-up texts: the insults mark the toxic ones.
    r = random.Random(8)
    text = lambda: " ".join(r.choice(WORDS) for _ in range(60))
    labelled = spark.createDataFrame([(i, text() + (" you idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)],
                                     "doc_id long, text string, toxic int")
    one, two, three = text(), text(), text()
    rows = [(None, one), (None, two), (None, text() + " you idiot"), (5, three), (5, text() + " you idiot"), (6, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = toxicity.keep_clean(table, toxicity.train(labelled), 0.7)
    order = lambda found: sorted(found, key=str)
    assert order(map(tuple, clean.collect())) == order([(None, one), (None, two), (5, three), (6, None)])

    copies = [(1, one), (2, one + " w1"), (2, two), (None, one + " w2"), (None, three), (7, None), (7, "")]
    kept = near_dedup.keep_one_each(spark.createDataFrame(copies, "doc_id long, text string"))
    assert order(map(tuple, kept.collect())) == order([(1, one), (2, two), (None, three), (7, None), (7, "")])


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert exact_dedup.exact_dedup(none).isEmpty() and near_dedup.near_duplicates(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty() and mixing.mix(none.drop("target")).isEmpty()
    assert packing.pack(none, tokenizer("word_bpe_49k.json"), 1).isEmpty()
    assert licenses.scan_licenses(none.selectExpr("text as path", "text")).isEmpty()
    folder = fresh_scratch_folder(spark, "no-tokens")
    token_store.write_tokens(none, tokenizer("word_bpe_49k.json"), 2, folder)
    assert token_store.read_tokens(spark, folder).isEmpty()
    no_labels = none.selectExpr("doc_id", "text", "part as toxic")
    assert toxicity.train(no_labels).score(docs).where("score > 0").isEmpty()
