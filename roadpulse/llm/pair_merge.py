"""Byte-pair merging of many short sequences at once, on ragged numpy arrays.

All sequences lie one behind the other in a flat array of symbols. In every
round each unfinished sequence merges its pair of lowest rank; a sequence
without a known pair leaves the arrays with the symbols that survived.
"""

from __future__ import annotations

import numpy as np

_NONE = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Ranks and results of symbol pairs.

    ``one_by_one`` marks results that can, with a neighbour, form a pair of
    lower rank than their own; of those a sequence merges only the leftmost in
    a round, so that the order of merges stays that of a one-at-a-time merge.
    """

    def __init__(self, left, right, rank, result, one_by_one=None):
        self._keys = _key(np.asarray(left, np.int64), np.asarray(right, np.int64))
        self._rank = np.append(np.asarray(rank, np.int32), _NONE)
        self.result = np.asarray(result, np.int32)
        self.one_by_one = np.zeros(len(self.result), bool) if one_by_one is None else one_by_one
        # A row of the table holds the pairs of one hash value; a row's width fits the fullest.
        self._bits = max(4, int(len(self._keys)).bit_length() + 1)
        spot = self._spot(self._keys)
        order = np.argsort(spot, kind="stable")
        inside = np.arange(len(order)) - np.searchsorted(spot[order], spot[order])
        width = int(inside.max(initial=0)) + 1
        self._table = np.full((width, 1 << self._bits), -1, np.int64)
        self._entry = np.full((width, 1 << self._bits), len(self._keys), np.int32)
        self._table[inside, spot[order]] = self._keys[order]
        self._entry[inside, spot[order]] = order

    def _spot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and rank of each pair; the greatest rank means that it is no pair."""
        keys = _key(left.astype(np.int64), right.astype(np.int64))
        spot = self._spot(keys)
        entry = np.full(len(keys), len(self.result), np.int32)
        for held, entries in zip(self._table, self._entry):
            hit = np.flatnonzero(held[spot] == keys)
            entry[hit] = entries[spot[hit]]
        return entry, self._rank[entry]


def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << 32) | (right & 0xFFFFFFFF)


def merge(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """The surviving symbols of all sequences, in order, and how many each has.

    ``symbols`` holds the sequences one behind the other, ``lengths`` their
    lengths, each at least 1. Negative symbols never merge.
    """
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    symbols = np.asarray(symbols, np.int32)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    entry = np.full(len(symbols), len(table.result), np.int32)
    rank = np.full(len(symbols), _NONE, np.int32)
    stale = np.arange(len(symbols))  # positions whose pair with the next symbol must be looked up
    while len(symbols):
        follows = np.append(sequence[1:] == sequence[:-1], False)
        look = stale[follows[stale]]
        rank[stale] = _NONE
        entry[look], rank[look] = table.find(symbols[look], symbols[look + 1])
        starts = np.flatnonzero(np.append(True, ~follows[:-1]))
        sizes = np.diff(np.append(starts, len(symbols)))
        best = np.minimum.reduceat(rank, starts)
        over = best == _NONE
        lowest = np.repeat(best, sizes)
        at = np.flatnonzero((rank == lowest) & (lowest != _NONE))
        at = _apart(at, sequence[at], table.one_by_one[entry[at]])
        symbols[at] = table.result[entry[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        if over.any():
            left = np.repeat(over, sizes)
            done.append((sequence[left], symbols[left]))
            keep &= ~left
        changed = np.zeros(len(symbols), bool)
        changed[at] = True
        changed[at[at > 0] - 1] = True
        # The symbol before a merged pair may itself have been the second of a merged pair.
        second = at[(at > 1)] - 1
        changed[second[~keep[second]] - 1] = True
        symbols, sequence, entry, rank = symbols[keep], sequence[keep], entry[keep], rank[keep]
        stale = np.flatnonzero(changed[keep])
    if not done:
        return symbols, np.zeros(len(lengths), np.int64)
    owner = np.concatenate([s for s, _ in done])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([s for _, s in done])[order], np.bincount(owner, minlength=len(lengths))


def _apart(at: np.ndarray, sequence: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Of the places of equal pairs, those to merge now: no two overlap."""
    if not len(at):
        return at
    first = np.append(True, sequence[1:] != sequence[:-1])
    keep = first | ~single
    joined = np.append(False, (at[1:] == at[:-1] + 1) & ~first[1:])
    if joined.any():  # a run such as "aaaa": merge every other place
        start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
        keep &= (np.arange(len(at)) - start) % 2 == 0
    return at[keep]
