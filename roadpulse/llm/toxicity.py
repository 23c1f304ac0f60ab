"""Toxicity scores from gradient-boosted trees over a few dense text features.

Features: density of insults (a fixed list and word beginnings learned from
labelled texts), how many stand near a word of address, disguised spellings,
capitals and punctuation. Trees learn from one part of the labelled sample and
an isotonic regression on another part turns their output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most about so many labelled texts are used for training.
LABELLED_ROWS = 12_000
# Word beginnings of so many letters can enter the learned list.
STEM_LENGTHS = range(4, 10)
# Least likelihood ratio (G-test) of a learned beginning; chance exceeds it once in ten million.
LEAST_EVIDENCE = 28.0
INSULTS = ("asshole", "bastard", "bitch", "clown", "coward", "creep", "cretin", "disgusting", "dumbass",
           "filthy", "freak", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "pig", "scum",
           "stupid", "trash", "vermin", "worthless", "wretch")
_ADDRESS = re.compile(r"\b(you|your|you're|u|ur|du|dein\w*|ihr|tu|toi|vous|votre|tú|usted|eres)\b")
_NEAR = 40  # characters
# Characters often put for letters: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s.
_FOLD = bytes.maketrans(b"013457@$", b"oieastas")
_WORD = re.compile(r"[^\W\d_]{4,}")
FEATURES = 10


def learn_stems(rows: Iterable[tuple[str, int]]) -> list[str]:
    """Word beginnings that mark toxic texts, the shortest of each family."""
    found, texts = (Counter(), Counter()), [0, 0]
    for text, toxic in rows:
        words = set(_WORD.findall(text.lower()))
        found[toxic].update({w[:k] for w in words for k in STEM_LENGTHS if k <= len(w)})
        texts[toxic] += 1
    share = texts[1] / max(1, sum(texts))
    stems: list[str] = []
    chosen: set[str] = set()
    for stem in sorted(found[1], key=lambda s: (len(s), s)):
        yes, no = found[1][stem], found[0][stem]
        if yes < 9 * no * share / (1 - share) or any(stem[:k] in chosen for k in STEM_LENGTHS):
            continue
        n = yes + no
        evidence = 2 * (yes * np.log(yes / (n * share)) + (no * np.log(no / (n * (1 - share))) if no else 0))
        if evidence >= LEAST_EVIDENCE:
            chosen.add(stem)
            stems.append(stem)
    return stems


@lru_cache(maxsize=2)
def _automaton(stems: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in stems:
        found.add_word(word, (len(word), 1))
    for word in INSULTS:
        found.add_word(word, (len(word), 0))
    found.make_automaton()
    return found


def features(text: str, stems: tuple[str, ...]) -> list[float]:
    """The dense features of one whole text."""
    plain = text.lower()
    raw = text.encode("utf-8", "replace")
    folded = plain.encode("utf-8", "replace").translate(_FOLD).decode("utf-8")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = len(text.split()) + 1
    hits, near, disguised = [0, 0], 0, 0
    for end, (length, kind) in _automaton(stems).iter(folded):
        start = end + 1 - length
        if start and folded[start - 1].isalpha():
            continue
        hits[kind] += 1
        disguised += folded[start:end + 1] != plain[start:end + 1]
        near += _ADDRESS.search(plain, max(0, start - _NEAR), end + _NEAR) is not None
    letters = counts[65:91].sum() + counts[97:123].sum() + 1
    marks = counts[33:48].sum() + counts[58:65].sum()
    return [float(x) for x in (
        hits[0], hits[0] / words, hits[1], hits[1] / words, near / words, disguised / words,
        counts[65:91].sum() / letters, counts[33] / words, marks / words, np.log1p(words))]


def with_features(docs: DataFrame, stems: list[str]) -> DataFrame:
    """``docs`` with the text replaced by its features; null counts as empty."""
    fixed = tuple(stems)

    @F.pandas_udf("array<double>")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or "", fixed) for t in texts])

    return docs.withColumn("features", extract("text")).drop("text")


class ToxicityModel:
    """Trees, calibration and learned stems; without labels of both kinds every score is 0."""

    def __init__(self, stems: list[str], trees=None, calibration=None):
        self.stems, self.trees, self.calibration = stems, trees, calibration

    def _raw(self, rows: DataFrame) -> DataFrame:
        vectors = rows.withColumn("features", array_to_vector("features"))
        return self.trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of every text; repeated rows are scored each."""
        return self.score_beside(docs.select("doc_id", "text"))

    def score_beside(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the text replaced by its score."""
        if self.trees is None:
            return rows.drop("text").withColumn("score", F.lit(0.0))
        raw = self._raw(with_features(rows, self.stems))
        scored = self.calibration.transform(raw) if self.calibration else raw.withColumn("prediction", F.col("raw"))
        return scored.withColumn("score", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))).drop("raw", "prediction")


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on rows (doc_id, text, toxic), toxic 0 or 1; other labels are left out.

    Beyond LABELLED_ROWS rows a sample by hash of the id is used.
    """
    rows = labelled.where("toxic in (0, 1)").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10)).alias("part"))
    share = min(1.0, LABELLED_ROWS / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    stems = learn_stems((r.text, r.toxic) for r in rows.where("part < 6").select("text", "toxic").toLocalIterator())
    ready = with_features(rows.where("part >= 6"), stems).withColumn("toxic", F.col("toxic").cast("double"))
    ready = ready.coalesce(4).cache()
    if ready.select("toxic").distinct().count() < 2:
        return ToxicityModel(stems)
    vectors = ready.withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(vectors.where("part < 8"))
    model = ToxicityModel(stems, trees)
    held = model._raw(ready.where("part >= 8"))
    if held.select("toxic").distinct().count() == 2:
        model.calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(held)
    ready.unpersist()
    return model


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The documents whose score is below ``threshold``, with all their columns.

    Every row is judged by its own text, so rows without an id or with a
    repeated one do not share a verdict.
    """
    # The row travels whole in one column, so its names never meet those of the model.
    rows = docs.select("text", F.struct("*").alias("row"))
    return model.score_beside(rows).where(F.col("score") < threshold).select("row.*")
