"""Ranks documents for given items by the terms they share.

A block of documents keeps one bitmap for each term. For an item, the bitmaps of
its terms, read across, give every document a mask of the terms it matches.
Documents with the same mask form a group, and a group's score is at most the
sum of the best contributions of its terms. Groups are scored in descending
order of that bound until none can reach the item's last rank any more.

All scores are whole numbers. ``weight`` makes rare terms count more, and
``length_part`` makes long documents need more occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored

# Items are searched together as long as their texts stay below this length; the
# documents' terms are read once for each such group of items.
ITEM_CHARACTERS = 8_000_000
BLOCK_DOCUMENTS = 16_384
BLOCK_TERMS = 2_000_000
_NO_ID = np.iinfo(np.int64).max
# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with only A-Z lower-cased."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents of every item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    not read. Every row of ``items`` is ranked by itself. Equal scores rank by
    doc_id, a missing id last. Documents that share no term with an item, and
    so null and empty texts, are not in its ranking.
    """
    found = None
    for block in _blocks_of_items(items):
        ranked = _search_block(docs, block, k)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def _blocks_of_items(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))).toLocalIterator():
        if block and size + len(text) > ITEM_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def _search_block(docs: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    wanted = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)}), np.int64)
              for _, text in items]
    matches = stored(matched_terms(docs, vocabulary), "matched-terms")
    count, length = matches.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for term, number in matches.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held_by[term] = number
    weights = np.array([weight(count, int(n)) for n in held_by], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        best = [_Best(k) for _ in wanted]
        for block in _blocks_of_documents(batches):
            documents = _Block(block, weights, count, length)
            for terms, top in zip(wanted, best):
                documents.search(terms, top)
        for i, top in enumerate(best):
            yield pa.RecordBatch.from_pydict({
                "item": np.full(len(top.ids), i), "doc_id": pa.array(top.ids, mask=top.ids == _NO_ID), "score": top.scores})

    tops = matches.where("size(terms) > 0").mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return (tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def weight(documents: int, held_by: int) -> int:
    """Weight of a term that ``held_by`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by + 1)))


def length_part(lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """100 for a document of average length, half of it independent of the length."""
    return 50 + (50 * lengths * documents) // total


def matched_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, length in terms, and each document's terms of ``vocabulary`` with their occurrences."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            lengths, sizes, hits = [], [], []
            for text in batch["text"].to_pylist():
                terms = terms_of(text)
                found = [i for i in map(known, terms) if i is not None]
                lengths.append(len(terms))
                sizes.append(len(found))
                hits += found
            owner = np.repeat(np.arange(len(sizes)), sizes)
            pairs, times = np.unique(owner * max(1, len(vocabulary)) + np.array(hits, np.int64), return_counts=True)
            owner, term = np.divmod(pairs, max(1, len(vocabulary)))
            stops = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(stops, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(stops, pa.array(times, pa.int32()))], ["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        match, "doc_id long, length long, terms array<int>, times array<int>")


def _blocks_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows, terms = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), BLOCK_DOCUMENTS // 4):
            part = batch.slice(start, BLOCK_DOCUMENTS // 4)
            held.append(part)
            rows, terms = rows + len(part), terms + len(part["terms"].flatten())
            if rows >= BLOCK_DOCUMENTS or terms >= BLOCK_TERMS:
                yield pa.Table.from_batches(held)
                held, rows, terms = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


class _Best:
    """The best documents of an item so far, best first."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def last(self) -> int:
        """What a document must score at least to enter the ranking."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.last()
        ids, scores = np.append(self.ids, ids[enough]), np.append(self.scores, scores[enough])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


class _Block:
    """Documents with a bitmap for each of their terms."""

    def __init__(self, table: pa.Table, weights: np.ndarray, count: int, total: int):
        self.ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        column = table["terms"].combine_chunks()
        self.term, self.stops = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
        times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.stops))
        lengths = length_part(table["length"].to_numpy(), count, total)
        self.part = weights[self.term] * ((1_000_000_000 * times) // (1000 * times + 20 * lengths[owner]))
        present, self.row = np.unique(self.term, return_inverse=True)
        self.row_of = np.full(len(weights), -1)
        self.row_of[present] = np.arange(len(present))
        self.best = np.zeros(len(present), np.int64)
        np.maximum.at(self.best, self.row, self.part)
        bits = np.zeros((len(present), -(-len(self.ids) // 8)), np.uint8)
        np.bitwise_or.at(bits, (self.row, owner >> 3), np.uint8(128) >> (owner & 7).astype(np.uint8))
        self.bits = bits

    def search(self, terms: np.ndarray, top: _Best) -> None:
        """Enter this block's documents into the ranking of an item with these terms."""
        rows = self.row_of[terms]
        rows = rows[rows >= 0]
        if not len(rows) or self.best[rows].sum() < top.last():
            return
        order, starts, bounds = self._groups(rows)
        wanted = np.zeros(len(self.best), bool)
        wanted[rows] = True
        stops = np.append(starts[1:], len(order))
        by_bound = np.argsort(-bounds, kind="stable")
        at, some = 0, 4 * top.k
        while at < len(by_bound) and bounds[by_bound[at]] >= top.last():
            # As many whole groups as hold some documents, but none that is out of reach by now.
            upto = at + 1 + np.searchsorted(np.cumsum((stops - starts)[by_bound[at:at + some]]), some)
            groups = by_bound[at:upto]
            groups = groups[bounds[groups] >= top.last()]
            members = order[_ranges(starts[groups], stops[groups])]
            top.add(self.ids[members], self._scores(members, wanted))
            at, some = upto, 2 * some

    def _groups(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents ordered by mask, where each mask's group starts, and the groups' bounds."""
        across = np.packbits(np.unpackbits(self.bits[rows], axis=1, count=len(self.ids)), axis=0)
        words = np.zeros((len(self.ids), -(-len(across) // 8) * 8), np.uint8)
        words[:, :len(across)] = across.T
        masks = words.view(np.uint64)
        order = np.lexsort(masks.T)
        order = order[masks[order].any(axis=1)]
        masks = masks[order]
        starts = np.flatnonzero(np.append(True, (masks[1:] != masks[:-1]).any(axis=1)))[:len(order)]
        matched = np.unpackbits(words[order[starts]], axis=1, count=len(rows))
        # Sums stay far below 2**53, so floating point keeps them exact.
        return order, starts, matched.astype(np.float64) @ self.best[rows].astype(np.float64)

    def _scores(self, members: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        starts, stops = self.stops[members], self.stops[members + 1]
        held = _ranges(starts, stops)
        parts = np.where(wanted[self.row[held]], self.part[held], 0)
        return np.add.reduceat(parts, np.cumsum(stops - starts) - (stops - starts))


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    sizes = stops - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
