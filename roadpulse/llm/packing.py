"""Pack documents into training sequences of several lengths.

Sequence lengths are powers of two, the tiers. A document longer than the
longest tier first gives full sequences of its own; what remains goes to the
smallest tier that holds it. A sequence starts with the longest piece left and
is filled with whole pieces of the shorter tiers; only when none fits is one
cut to close the gap. Sequences are dealt to step groups of about equal size.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadpulse.llm.words import word_encoder

TIERS = (256, 512, 1024, 2048)
# Remainders that wait for each other before a partition packs them.
WAITING = 4096
# Tokens of one step group.
STEP_TOKENS = 64 * 2048

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "sequence_length long, step_group long, ids binary")


def fill(pieces: list[tuple[int, int]], tiers: tuple[int, ...], last: bool
         ) -> tuple[list[tuple[int, list[tuple[int, int, int]]]], list[tuple[int, int]]]:
    """Sequences of pieces, and the pieces left for a later call.

    A piece is (length, key); a sequence is (tier, [(key, start, length)]),
    ``start`` counted from the piece's own. Every sequence but the last of a
    ``last`` call is full.
    """
    rest = sorted((length, key, 0) for length, key in pieces)
    total, sequences = sum(length for length, _, _ in rest), []
    while rest:
        tier = next(t for t in tiers if t >= rest[-1][0])
        if total < tier:
            if not last:
                break
            tier = max((t for t in tiers if t <= total), default=tiers[-1])
        gap, inside = tier, []
        while gap and rest:
            at = bisect_right(rest, (gap, float("inf"), 0)) - 1
            if at >= 0:
                length, key, start = rest.pop(at)
            else:  # all are longer: cut the shortest
                length, key, start = rest.pop(0)
                insort(rest, (length - gap, key, start + gap))
                length = gap
            inside.append((key, start, length))
            gap -= length
        total -= tier - gap
        sequences.append((tier, inside))
    return sequences, [(length, (key, start)) for length, key, start in rest]


class _Packer:
    """Packs the documents of one partition as they come."""

    def __init__(self, partition: int, tiers: tuple[int, ...]):
        self._tiers, self._first = tiers, partition << 33
        self._sequences = self._steps = 0
        self._waiting: list[tuple[int, int]] = []
        self._ids: dict[int, tuple] = {}
        self._next = 0
        self._ready: list[tuple[int, list[tuple]]] = []

    def add(self, doc_id, ids: bytes) -> None:
        tokens, longest = len(ids) // 4, self._tiers[-1]
        whole = tokens - tokens % longest
        for start in range(0, whole, longest):
            self._ready.append((longest, [(doc_id, start, longest, tokens, ids[4 * start:4 * (start + longest)])]))
        if whole < tokens:
            self._ids[self._next] = (doc_id, whole, tokens, ids[4 * whole:])
            self._waiting.append((tokens - whole, self._next))
            self._next += 1

    def pack(self, last: bool = False) -> pd.DataFrame | None:
        """The rows of all sequences that are ready."""
        if not last and len(self._waiting) < WAITING and len(self._ready) < WAITING:
            return None
        sequences, left = fill(self._waiting, self._tiers, last)
        for tier, inside in sequences:
            rows = []
            for key, start, length in inside:
                doc_id, first, tokens, ids = self._ids[key]
                rows.append((doc_id, first + start, length, tokens, ids[4 * start:4 * (start + length)]))
            self._ready.append((tier, rows))
        held = {}
        self._waiting = []
        for length, (key, start) in left:
            doc_id, first, tokens, ids = self._ids[key]
            held[self._next] = (doc_id, first + start, tokens, ids[4 * start:])
            self._waiting.append((length, self._next))
            self._next += 1
        self._ids = held
        return self._rows()

    def _rows(self) -> pd.DataFrame | None:
        if not self._ready:
            return None
        # Longest first, forth and back over the groups, so that all get about as many tokens.
        self._ready.sort(key=lambda s: -s[0])
        groups = max(1, round(sum(t for t, _ in self._ready) / STEP_TOKENS))
        rows = []
        for i, (tier, pieces) in enumerate(self._ready):
            turn, place = divmod(i, groups)
            group = self._first + self._steps + (place if turn % 2 == 0 else groups - 1 - place)
            offset = 0
            for doc_id, start, length, tokens, ids in pieces:
                rows.append((doc_id, start, length, tokens, self._first + self._sequences, offset, tier,
                             group, ids))
                offset += length
            self._sequences += 1
        self._steps += groups
        self._ready = []
        out = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in PIECE_SCHEMA.split(", ")])
        return out.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its ids.

    Texts are encoded whole (null counts as empty) and followed by ``end_id``,
    so every document has at least one token. Each partition packs its own
    documents; only its last sequence can have fewer tokens than its length.
    ``ids`` holds unsigned 32-bit integers, little-endian. Repeated rows are
    packed as often as they occur; columns besides doc_id and text are not read.
    """
    end = np.uint32(end_id).tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(TaskContext.get().partitionId(), tiers)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at:at + 1000]
                ids = word_encoder(tokenizer).encode(some["text"].tolist())
                for doc_id, tokens in zip(some["doc_id"].tolist(), ids):
                    packer.add(None if pd.isna(doc_id) else int(doc_id), tokens + end)
                if (rows := packer.pack()) is not None:
                    yield rows
        if (rows := packer.pack(last=True)) is not None:
            yield rows

    return docs.select("doc_id", "text").mapInPandas(packed, PIECE_SCHEMA)
