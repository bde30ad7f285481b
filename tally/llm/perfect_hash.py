"""Minimal perfect hash tables: sets of 64-bit keys with a count each, in about 13 bytes a key.

Every level of a table is a bit array. A key that has a position of the level to itself sets that
bit; the others go on to the next level. A key's slot is the number of set bits before its own, so
slots have no gaps. The slot holds the key's fingerprint, by which keys outside the set are told
apart, and its count.
"""

from __future__ import annotations

import numpy as np

from tally.llm.shingles import mix

SPACE = 2


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)


class CountTable:
    """Counts of a fixed set of keys, given by the `levels` of the hash function and two arrays by slot."""

    def __init__(self, levels: list[bytes], marks: bytes, counts: bytes):
        self.levels = [np.frombuffer(level, dtype=np.uint64) for level in levels]
        self.marks, self.counts = np.frombuffer(marks, dtype=np.uint64), np.frombuffer(counts, dtype=np.uint32)
        ones = [np.bitwise_count(level).astype(np.int64) for level in self.levels]
        firsts = np.cumsum([0, *(n.sum() for n in ones)])
        self.before = [first + np.cumsum(n) - n for first, n in zip(firsts, ones, strict=False)]

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountTable:
        """Build the table of distinct keys; counts beyond 32 bits are held as the largest one."""
        levels, rest = [], keys
        while len(rest):
            size = 64 * -(-SPACE * len(rest) // 64)
            at = _positions(rest, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            rest = rest[~alone[at]]
        blank = np.zeros(len(keys), dtype=np.uint64).tobytes()
        table = cls(levels, blank, blank[: 4 * len(keys)])
        slots = table.slots(keys)
        table.marks, table.counts = np.empty_like(keys), np.empty(len(keys), dtype=np.uint32)
        table.marks[slots], table.counts[slots] = keys, np.minimum(counts, 0xFFFFFFFF)
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key of the set; any slot or -1 for other keys."""
        out, rest = np.full(len(keys), -1), np.arange(len(keys))
        for number, (level, before) in enumerate(zip(self.levels, self.before, strict=True)):
            at = _positions(keys[rest], number, 64 * len(level))
            word, bit = level[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[found]] = (before[at >> 6] + below)[found]
            rest = rest[~found]
        return out

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The count of every key, 0 for keys outside the set."""
        if not len(self.marks):
            return np.zeros(len(keys), dtype=np.int64)
        slots = self.slots(keys)
        return np.where((slots >= 0) & (self.marks[slots] == keys), self.counts[slots], 0).astype(np.int64)

    def parts(self) -> tuple[list[bytes], bytes, bytes]:
        """What the table is built from again, for storing it."""
        return [level.tobytes() for level in self.levels], self.marks.tobytes(), self.counts.tobytes()
