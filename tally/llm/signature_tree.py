"""Signature trees over token sets, and the dual traversal that finds possibly similar sets.

A set's signature is a bitmap with one bit for each token hash, its size, and its excess: the
tokens that found their bit taken. An inner node holds the OR of its children's bitmaps, the
smallest size and the largest excess below it. Two sets below nodes A and B share at most
``popcount(A & B) + min(excess)`` tokens, so node pairs that cannot reach the overlap their
sizes call for are dropped with all the sets below them.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8


def bitmap_bits(size: int) -> int:
    """Bits of the signature of a set with `size` tokens: a power of two, two to four a token."""
    return max(64, 1 << (2 * size - 1).bit_length())


def bitmap(tokens: np.ndarray) -> bytes:
    bits = np.zeros(bitmap_bits(len(tokens)), dtype=bool)
    bits[(tokens & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _possible(nodes: tuple, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs may hold sets whose similarity reaches `percent`."""
    maps, least, most, excess = nodes
    shared = np.bitwise_count(maps[left] & maps[right]).sum(axis=1, dtype=np.int64)
    shared += np.minimum(excess[left], excess[right])
    close = (100 * most[left] >= percent * least[right]) & (100 * most[right] >= percent * least[left])
    return close & ((100 + percent) * shared >= percent * (least[left] + least[right]))


def possible_pairs(maps: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (left < right) of sets whose Jaccard similarity may reach `percent`.

    `maps` has one row of 64-bit words per set, all equally long. No pair that reaches the
    threshold is missed.
    """
    order = np.argsort(sizes, kind="stable")
    maps, sizes = maps[order], sizes[order].astype(np.int64)
    excess = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [(maps, sizes, sizes, excess)]
    while len(levels[-1][1]) > FANOUT:
        below = levels[-1]
        starts = np.arange(0, len(below[1]), FANOUT)
        levels.append((np.bitwise_or.reduceat(below[0], starts), np.minimum.reduceat(below[1], starts),
                       np.maximum.reduceat(below[2], starts), np.maximum.reduceat(below[3], starts)))
    top = len(levels[-1][1])
    left, right = np.triu_indices(top)
    for depth in range(len(levels) - 1, -1, -1):
        keep = (left == right) | _possible(levels[depth], left, right, percent)
        left, right = left[keep], right[keep]
        if depth:
            step = np.arange(FANOUT)
            left = (left[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            right = (right[:, None, None] * FANOUT + 0 * step[:, None] + step).ravel()
            inside = (left <= right) & (right < len(levels[depth - 1][1]))
            left, right = left[inside], right[inside]
    apart = left != right
    return order[left[apart]], order[right[apart]]


def fold(signature: np.ndarray, words: int) -> np.ndarray:
    """Shorten signatures to `words` 64-bit words; a token's bit in the short one is the OR of its bits."""
    while signature.shape[1] > words:
        half = signature.shape[1] // 2
        signature = signature[:, :half] | signature[:, half:]
    return signature
