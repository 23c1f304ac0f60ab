"""Suffix arrays by two-stage sorting (Ko and Aluru, 2005), on numpy arrays.

Only suffixes smaller than their successor are sorted directly. All others
follow by scanning the buckets of first bytes from left to right: a suffix of a
scanned bucket puts the one that starts a byte earlier at the front of that
one's bucket.
"""

from __future__ import annotations

import numpy as np

# Depths in bytes at which copies, which no further byte tells apart, leave the direct sort.
COPIES_LEAVE_AT = (24, 56, 120)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    out = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for held in (1, 2, 4):  # each word takes in the one that follows it
        out = (out[:-held] << np.uint64(8 * held)) | out[held:]
    return out


def _word_at(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    inside = at < len(words)
    return np.where(inside, words[np.where(inside, at, 0)], 0)


def common_prefixes(left: np.ndarray, right: np.ndarray, words: np.ndarray, most: int) -> np.ndarray:
    """How many bytes are equal from each pair of positions on, exact up to ``most``.

    ``left`` ascends. Where the next pair lies equally far on at both places, the count
    goes on from there, so copies are compared once and not again from each of their bytes.
    """
    def same(pairs: np.ndarray, done: int) -> np.ndarray:
        differ = _word_at(words, left[pairs] + done) ^ _word_at(words, right[pairs] + done)
        out = np.full(len(pairs), 8)
        odd = np.flatnonzero(differ)
        out[odd] = sum(((differ[odd] >> np.uint64(64 - 8 * k)) == 0).astype(np.int64) for k in range(1, 8))
        return out

    count = same(np.arange(len(left)), 0)
    step = np.diff(left)
    goes_on = np.append((step <= 8) & (step == np.diff(right)), False) & (count == 8)
    stops = np.flatnonzero(~goes_on)
    equal = stops[count[stops] == 8]
    for done in range(8, most, 8):
        if not len(equal):
            break
        more = same(equal, done)
        count[equal] += more
        equal = equal[more == 8]
    stop = stops[np.searchsorted(stops, np.arange(len(left)))]
    return count[stop] + left[stop] - left


def _all_equal(at: np.ndarray, group: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """For each number of ``group``: whether its positions share ``depth`` bytes."""
    pair = np.flatnonzero(group[1:] == group[:-1])
    pair = pair[np.argsort(at[pair], kind="stable")]
    short = common_prefixes(at[pair], at[pair + 1], words, depth) < depth
    return np.bincount(group[pair[short]], minlength=group[-1] + 1) == 0


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions in order of their first ``depth`` bytes, eight at a time, only ties going on."""
    at = at[np.argsort(words[at], kind="stable")]
    group = np.cumsum(np.append(0, np.diff(words[at]) != 0)) if len(at) else at
    place = np.arange(len(at))  # of what is still tied
    for done in range(8, depth, 8):
        tied = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        if done in COPIES_LEAVE_AT and tied.any():
            tied &= ~_all_equal(at[place], group, words, depth)[group]
        place, group = place[tied], group[tied]
        if not len(place):
            break
        key = _word_at(words, at[place] + done)
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[1:][(key[1:] != key[:-1]) & (group[1:] == group[:-1])]] = True
        moved = np.flatnonzero(mixed[group])
        order = moved[np.lexsort((key[moved], group[moved]))]
        at[place[moved]], key[moved] = at[place[order]], key[order]
        group = np.cumsum(np.append(0, (np.diff(group) != 0) | (np.diff(key) != 0)))
    return at


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``data`` in order of their suffixes, compared over ``depth`` bytes at least."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    rises = np.append(data[:-1] < data[1:], False)
    decided = np.append(data[:-1] != data[1:], True)
    where = np.where(decided, np.arange(n), n)
    smaller = rises[np.minimum.accumulate(where[::-1])[::-1]]  # than its successor
    direct = _sort_directly(np.flatnonzero(smaller), _words(data), depth)
    bounds = np.searchsorted(data[direct], np.arange(257))
    fronts: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            order = np.argsort(data[before], kind="stable")
            before = before[order]
            cuts = np.flatnonzero(np.diff(data[before])) + 1
            for part in np.split(before, cuts):
                fronts[data[part[0]]].append(part)

    fronts[data[n - 1]].append(np.array([n - 1]))  # the end follows it, smaller than any byte
    out = []
    for byte in range(256):
        at = 0
        while at < len(fronts[byte]):  # grows while equal bytes precede each other
            part = fronts[byte][at]
            out.append(part)
            induce(part)
            at += 1
        part = direct[bounds[byte]:bounds[byte + 1]]
        out.append(part)
        induce(part)
    return np.concatenate(out)


def repeated_starts(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next ``length`` bytes occur at another position too.

    ``room`` tells how many bytes a match from each position may span; common
    prefixes are compared between neighbours of the suffix array.
    """
    order = suffix_array(data, length)
    order = order[room[order] >= length]
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    same = at[common_prefixes(at, before[at], _words(data), length) >= length]
    found = np.zeros(len(data), bool)
    found[same] = found[before[same]] = True
    return np.flatnonzero(found)
