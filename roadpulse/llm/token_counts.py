"""Token counts of whole texts under a byte-pair piece model.

Texts are cut where no piece reaches over: before each run of spaces. The
distinct parts that a worker has not met yet are merged together by
``pair_merge``, and the symbols that survive are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from roadpulse.llm.pair_merge import MergeTable, merge

# Parts kept by a worker, some 150 bytes each; a full table starts anew, which changes no result.
KNOWN_PARTS = 250_000
LONGEST_KEPT = 40
CHARACTERS_AT_ONCE = 1_000_000
_PARTS = re.compile(" *[^ ]+| +")
_NORMAL, _BYTE = 1, 6


class PieceCounter:
    """Counts tokens as the sentencepiece library gives them for a BPE model file."""

    def __init__(self, path: str):
        model = model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal, trainer = model.normalizer_spec, model.trainer_spec
        if (trainer.model_type != 2 or normal.name != "identity" or normal.remove_extra_whitespaces
                or not trainer.byte_fallback or not normal.add_dummy_prefix):
            raise ValueError("Only BPE models with identity normalisation and byte fallback are counted")
        pieces = sorted((p for p in model.pieces if p.type == _NORMAL), key=lambda p: -p.score)
        rank = {p.piece.replace("▁", " "): i for i, p in enumerate(pieces)}
        if any(" " in p.lstrip(" ") for p in rank) or any(p.type not in (1, 2, 3, 6) for p in model.pieces):
            raise ValueError("A piece reaches over a space, or is defined by the user")
        self._symbol = np.full(0x110000, -1, np.int32)
        for piece, i in rank.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        splits = [(rank[p[:k]], rank[p[k:]], i) for p, i in rank.items() for k in range(1, len(p))
                  if p[:k] in rank and p[k:] in rank]
        left, right, joined = np.array(splits).T
        early = np.zeros(len(rank), bool)  # pieces that may grow into one of lower rank
        for a, b, i in splits:
            early[a] |= i < a
            early[b] |= i < b
        self._merges = MergeTable(left, right, joined, joined, early[joined])
        self._known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; null and empty texts have none."""
        out, some, size = [], [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > CHARACTERS_AT_ONCE:
                out += self._count_some(some)
                some, size = [], 0
        return out + self._count_some(some)

    def _count_some(self, texts: list[str]) -> list[int]:
        split = [_parts(t) for t in texts]
        known = self._known
        new = set().union(*split).difference(known)
        if len(known) + len(new) > KNOWN_PARTS:
            known.clear()
            new = set().union(*split)
        known.update(self._count_parts(list(new)))
        counts = [sum([known[p] for p in parts]) for parts in split]
        for part in new:
            if len(part) > LONGEST_KEPT:
                del known[part]
        return counts

    def _count_parts(self, parts: list[str]) -> dict[str, int]:
        if not parts:
            return {}
        characters = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), "<u4")
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        symbols = self._symbol[characters]
        # A character without a piece becomes one token for each of its UTF-8 bytes.
        more = np.where(symbols < 0, np.searchsorted([0x80, 0x800, 0x10000], characters, "right"), 0)
        extra = np.add.reduceat(more, np.cumsum(lengths) - lengths)
        _, left = merge(symbols, lengths, self._merges)
        return dict(zip(parts, (left + extra).tolist()))


def _parts(text: str) -> list[str]:
    """The text after the added first space, cut before each run of spaces."""
    if not text:
        return []
    text = text.replace("▁", " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return _PARTS.findall(" " + text)
    return [" " + part for part in text.split(" ")]


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The counter of this worker process; the parts it knows serve all its tasks."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text; null counts as empty.

    One row per input row, repeated ids included; other columns are not read.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "n_bytes": [len(t.encode("utf-8", "replace")) for t in texts],
                                "n_tokens": piece_counter(model).count(texts)})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
