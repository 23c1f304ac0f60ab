"""Texts to piece ids and back, as the sentencepiece library gives them for a byte-pair model.

A text is cut into words where no piece can reach over. The words that a worker
has not met lately lie one behind the other in flat arrays, and every round
merges each word's pair of lowest rank, until no word has a pair left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from roadpulse.llm.pair_merge import MergeTable, merge

# Words that a worker keeps, some 150 bytes each; a full table starts anew, which changes no result.
KNOWN_WORDS = 250_000
LONGEST_KEPT = 40
CHARACTERS_AT_ONCE = 500_000
_WORDS = re.compile(" *[^ ]+| +")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceCodec:
    """Encodes and decodes under the model file at ``path``."""

    def __init__(self, path: str):
        model = model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal, trainer = model.normalizer_spec, model.trainer_spec
        if (trainer.model_type != 2 or normal.name != "identity" or normal.remove_extra_whitespaces
                or not trainer.byte_fallback or not normal.add_dummy_prefix):
            raise ValueError("Only byte-pair models with identity normalisation and byte fallback are supported")
        texts = [p.piece.replace("▁", " ") for p in model.pieces]
        kinds = [p.type for p in model.pieces]
        if set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("Pieces defined by the user are not supported")
        # What each id stands for in a decoded text.
        said = {_NORMAL: lambda t: t.encode(), _UNKNOWN: lambda t: " ⁇ ".encode(), _CONTROL: lambda t: b"",
                _BYTE: lambda t: bytes([int(t[3:5], 16)])}
        self._bytes = [said[kind](text) for text, kind in zip(texts, kinds)]
        self._byte_ids = np.zeros(256, np.int32)
        for i, kind in enumerate(kinds):
            if kind == _BYTE:
                self._byte_ids[self._bytes[i][0]] = i

        # Symbols are the ranks of pieces: pieces of higher score are merged first.
        normal_ids = [i for i, kind in enumerate(kinds) if kind == _NORMAL]
        self._id = np.array(sorted(normal_ids, key=lambda i: -model.pieces[i].score), np.int32)
        rank = {texts[i]: r for r, i in enumerate(self._id)}
        if any(" " in text.lstrip(" ") for text in rank):
            raise ValueError("A piece reaches over a space")
        self._symbol = np.full(0x110000, -1, np.int32)
        for text, r in rank.items():
            if len(text) == 1:
                self._symbol[ord(text)] = r
        pairs = [(rank[t[:k]], rank[t[k:]], r) for t, r in rank.items() for k in range(1, len(t))
                 if t[:k] in rank and t[k:] in rank]
        left, right, joined = np.array(pairs).T
        # Pieces that can grow into one of lower rank must be merged one after the other.
        early = np.zeros(len(rank), bool)
        early[left[joined < left]] = early[right[joined < right]] = True
        self._merges = MergeTable(left, right, joined, joined, early[joined])
        inside = {text[k:k + 2] for text in rank for k in range(len(text) - 1)}
        self._neighbours = np.sort(np.array([_pair(ord(a), ord(b)) for a, b in inside], np.int64))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        out, some, size = [], [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > CHARACTERS_AT_ONCE:
                out += self._encode_some(some)
                some, size = [], 0
        return out + self._encode_some(some)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding adds at its start."""
        data = b"".join([self._bytes[i] for i in ids.tolist()])
        return data.removeprefix(b" ").decode("utf-8", "replace")

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        split = [_words(t) for t in texts]
        known = self._known
        new = set().union(*split).difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = set().union(*split)
        known.update(self._encode_words(list(new)))
        ids = [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in split]
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in new:
            if len(word) > LONGEST_KEPT:
                known.pop(word, None)
        return ids

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        if not words:
            return {}
        characters = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        # Besides the ends of words, cut where no piece has these two characters side by side.
        pairs = _pair(characters[:-1], characters[1:])
        at = np.searchsorted(self._neighbours, pairs).clip(max=len(self._neighbours) - 1)
        cut = np.append(self._neighbours[at] != pairs, True)
        cut[ends - 1] = True
        parts = np.flatnonzero(cut) + 1
        symbols = self._symbol[characters]
        # A character without a piece never merges; it keeps its code as a negative symbol.
        symbols = np.where(symbols < 0, -1 - characters, symbols).astype(np.int32)
        merged, counts = merge(symbols, np.diff(parts, prepend=0), self._merges)
        ids, sizes = self._ids(merged)
        stops = np.append(0, np.cumsum(sizes))[np.cumsum(counts)][np.searchsorted(parts, ends)]
        data, bounds = ids.tobytes(), [0, *(4 * stops).tolist()]
        return {w: data[a:b] for w, a, b in zip(words, bounds, bounds[1:])}

    def _ids(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of merged symbols, and how many each has: one for each byte of a character without a piece."""
        sizes = np.ones(len(symbols), np.int64)
        ids = self._id[np.maximum(symbols, 0)]
        missing = np.flatnonzero(symbols < 0)
        if not len(missing):
            return ids, sizes
        spelled = [chr(-1 - s).encode() for s in symbols[missing].tolist()]
        sizes[missing] = [len(s) for s in spelled]
        ids = np.repeat(ids, sizes)
        ids[np.repeat(symbols < 0, sizes)] = self._byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, sizes


def _pair(left, right):
    return (left << 32) | right


def _words(text: str) -> list[str]:
    """The text after the added first space, cut before each run of spaces."""
    if not text:
        return []
    text = text.replace("▁", " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return _WORDS.findall(" " + text)
    return [" " + word for word in text.split(" ")]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The codec of this worker process; the words it knows serve all its tasks."""
    return PieceCodec(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null counts as empty.

    One row per input row, repeated and missing ids included; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = piece_codec(model).encode(batch["text"].to_pylist())
            stops = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([*ids, np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(stops, flat)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, model: str) -> DataFrame:
    """The rows of doc_id and ids with the decoded text; no ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, sizes = ids.flatten().to_numpy(zero_copy_only=False), ids.value_lengths().fill_null(0).to_numpy()
            texts = [piece_codec(model).decode(part) for part in np.split(flat, np.cumsum(sizes)[:-1])] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
