"""Directly addressable codes for token ids (Brisaboa, Ladra and Navarro, 2013).

Every id is cut into chunks of ``BITS`` bits. Level 0 holds the lowest chunk of
each id and a bitmap that tells which ids continue; level 1 holds the next
chunk of those, and so on. A directory of bit counts per 512 bits gives the
place of an id's next chunk, so one id is read without decoding its neighbours.

Layout, little-endian: magic "DAC1", uint32 number of levels, then for each
level uint64 n, n chunk bytes, the bitmap padded to 64 bytes, and the uint32
directory. The last level has no bitmap and no directory.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DAC1"
BITS = 8
_BLOCK = 64  # bytes of bitmap between two directory entries


def encode(ids: np.ndarray) -> bytes:
    """The codes of unsigned 32-bit ids."""
    level, out = np.asarray(ids, np.uint32), []
    while True:
        more = level >> BITS
        goes_on = more > 0
        last = not goes_on.any()
        out += [np.uint64(len(level)).tobytes(), level.astype(np.uint8).tobytes()]
        if last:
            break
        bitmap = np.packbits(goes_on, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % _BLOCK))
        ones = np.bitwise_count(bitmap).reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint32)
        out += [bitmap.tobytes(), (np.cumsum(ones, dtype=np.uint32) - ones).tobytes()]
        level = more[goes_on]
    return MAGIC + np.uint32((len(out) + 2) // 4).tobytes() + b"".join(out)


class Codes:
    """Reads encoded ids: any one of them, or a range."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("These are no directly addressable codes")
        count, at = int(np.frombuffer(data, "<u4", 1, 4)[0]), 8
        self._levels = []
        for k in range(count):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            at += 8 + n
            bitmap = ranks = None
            if k < count - 1:
                blocks = -(-n // (8 * _BLOCK))
                bitmap = np.frombuffer(data, np.uint8, blocks * _BLOCK, at)
                ranks = np.frombuffer(data, "<u4", blocks, at + len(bitmap))
                at += len(bitmap) + 4 * blocks
            self._levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def _rank(self, level: int, at: int) -> int:
        """Number of ids before ``at`` that continue on the next level."""
        _, bitmap, ranks = self._levels[level]
        block, byte = at // (8 * _BLOCK), at // 8
        if block == len(ranks):
            return int(ranks[-1]) + int(np.bitwise_count(bitmap[-_BLOCK:]).sum()) if block else 0
        whole = int(np.bitwise_count(bitmap[block * _BLOCK:byte]).sum())
        part = int(bitmap[byte]) & ((1 << at % 8) - 1)
        return int(ranks[block]) + whole + part.bit_count()

    def __getitem__(self, at: int) -> int:
        """One id, read through its chunks only."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            value |= int(chunks[at]) << (BITS * level)
            if bitmap is None or not int(bitmap[at // 8]) >> (at % 8) & 1:
                break
            at = self._rank(level, at)
        return value

    def range(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        out, where = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            out[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(BITS * level)
            if bitmap is None or start == stop:
                break
            first = start // 8
            bits = np.unpackbits(bitmap[first:-(-stop // 8)], bitorder="little")
            where = where[bits[start - 8 * first:stop - 8 * first].astype(bool)]
            start = self._rank(level, start)
            stop = start + len(where)
        return out
