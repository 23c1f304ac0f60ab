"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from roadpulse.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, terms string, score int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ranking(docs, item, k):
    terms = [(i, Counter(TERM.findall(lower(text)))) for i, text in docs]
    terms = [(i, c, sum(c.values())) for i, c in terms if c]
    count, total, scores = len(terms), sum(n for _, _, n in terms), []
    wanted = {t: sum(t in c for _, c, _ in terms) for t in set(TERM.findall(lower(item)))}
    for i, c, n in terms:
        m = 50 + 50 * n * count // total
        score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                    for t, df in wanted.items() if c[t])
        if score > 0:
            scores.append((-score, math.inf if i is None else i))
    return [(rank + 1, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]


@pytest.mark.parametrize("block", [16_384, 40])
def test_ranking_equals_plain_scores(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "ITEM_CHARACTERS", 900)  # several groups of items
    r = random.Random(2)
    words = [f"W{i}" for i in range(150)] + ["é", "ÀÉ", "x1", "漢字"]
    text = lambda n: r.choice([" ", ", ", "_"]).join(r.choice(words[:r.choice([9, 154])]) for _ in range(n))
    docs = [(i, text(r.randint(1, 60))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "-- !"), (903, docs[5][1]), (904, docs[5][1]), (904, docs[5][1]), (None, docs[5][1]),
             (905, text(20_000))]
    # The second item has more than 64 terms, and one id stands on two items.
    items = [(1, text(12)), (2, text(300)), (2, docs[5][1]), (3, None), (None, "W3 w3 unheard"), (4, "!")]
    table = spark.createDataFrame([(*d, "t", 1) for d in docs], DOCS).repartition(3)
    got = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    expected = [(i, *row) for i, text in items for row in ranking(docs, text, 20)]
    key = lambda row: (row[0] or 0, row[1], row[3], row[2] or -1)
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_nothing_to_search(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([], DOCS)
    assert lexical_search.search(docs, items, 5).isEmpty() and lexical_search.search(docs, items.limit(0), 5).isEmpty()
