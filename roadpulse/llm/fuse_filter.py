"""Static binary-fuse filter over 64-bit keys (Graf and Lemire, 2022), built with numpy.

Each key owns three slots in consecutive segments; the xor of the three bytes
equals the key's fingerprint. A key of the set always passes; any other key
passes with probability 1/256. The filter takes about 9 bits per key.
"""

from __future__ import annotations

import numpy as np

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u8"), ("segments", "<u8")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each key, one in each of three neighbouring segments."""
    first = (h >> np.uint64(40)) % np.uint64(segments) * np.uint64(segment)
    inside = np.uint64(segment - 1)
    return np.stack([
        first + (h & inside),
        first + np.uint64(segment) + ((h >> np.uint64(18)) & inside),
        first + np.uint64(2 * segment) + (_mix(h, 1) & inside),
    ]).astype(np.int64)


def _fingerprint(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(32)) ^ h).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of distinct 64-bit keys, as bytes."""
    keys = np.unique(np.asarray(keys, dtype=np.uint64))
    n = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    for seed in range(1, 1000):
        segments = max(1, -(-int(n * factor) // segment) - 2)
        table = _fill(keys, seed, segment, segments)
        if table is not None:
            return np.array([(seed, segment, segments)], _HEADER).tobytes() + table.tobytes()
        if seed % 10 == 0:  # small sets may need more room
            factor *= 1.1
    raise RuntimeError("No seed lets the filter be built")


def _fill(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray | None:
    """Peel keys that are alone in a slot, round by round, then set slots in reverse."""
    h = _mix(keys, seed)
    slots = _slots(h, segment, segments)
    size = (segments + 2) * segment
    count = np.bincount(slots.ravel(), minlength=size)
    owners = np.zeros(size, np.int64)  # xor of the keys still in a slot
    for row in slots:
        np.bitwise_xor.at(owners, row, np.arange(len(keys)))
    rounds, left = [], len(keys)
    alone = np.flatnonzero(count == 1)
    while len(alone):
        key, at = np.unique(owners[alone], return_index=True)
        rounds.append((key, alone[at]))
        left -= len(key)
        touched = slots[:, key]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(owners, touched.ravel(), np.tile(key, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    if left:
        return None
    table, prints = np.zeros(size, np.uint8), _fingerprint(h)
    for key, slot in reversed(rounds):
        a, b, c = slots[:, key]
        table[slot] = 0
        table[slot] = prints[key] ^ table[a] ^ table[b] ^ table[c]
    return table


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the set; never false for a key of the set."""
    head = np.frombuffer(data, _HEADER, 1)[0]
    table = np.frombuffer(data, np.uint8, offset=_HEADER.itemsize)
    h = _mix(np.asarray(keys, dtype=np.uint64), int(head["seed"]))
    a, b, c = _slots(h, int(head["segment"]), int(head["segments"]))
    return _fingerprint(h) == table[a] ^ table[b] ^ table[c]
