"""Vectorised word and shingle hashes of Arrow text columns, for use inside Spark tasks.

Words are runs of characters other than space and the control characters tab to carriage
return. Hashes are 64 bits wide, depend only on the text, and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = np.asarray(values, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BLANK_BYTES = np.zeros(256, dtype=bool)
BLANK_BYTES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


# Bytes hashed at a time, to keep the arrays small; pieces end at a blank.
_PIECE = 1 << 20
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


@cache
def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans of some bytes, A-Z lower-cased; ends are included, and no span is empty."""
    size = _PIECE << max(0, (len(raw) - 1).bit_length() - _PIECE.bit_length() + 1)
    sums = np.cumsum(_LOWER_VALUES[raw] * _powers(_BASE, size)[: len(raw)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = (sums[ends] - before) * _powers(_INVERSE, size)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def line_pieces(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of all texts joined by line feeds, in pieces of about a million that hold whole lines.

    A null text is an empty line. Pieces come without the line feed that ends them.
    """
    raw = np.frombuffer("\n".join(texts.fill_null("").to_pylist()).encode(), dtype=np.uint8)
    at = 0
    while at <= len(raw):
        end = at + _PIECE
        while end < len(raw) and not (raw[end : end + _PIECE] == 10).any():
            end += _PIECE
        end = end + int(np.argmax(raw[end : end + _PIECE] == 10)) if end < len(raw) else len(raw)
        yield raw[at:end]
        at = end + 1


def _piece_hashes(raw: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of some bytes, in which new texts begin at `inner`."""
    solid = ~BLANK_BYTES[raw]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, span_hashes(raw, starts, ends)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, A-Z lower-cased, and the offsets of each text's words.

    A null text has no words. Texts are hashed together in a few array passes over their bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    starts, hashes, at = [], [], 0
    while at < len(raw):
        end = at + _PIECE
        while end < len(raw) and not BLANK_BYTES[raw[end : end + 4096]].any():
            end += 4096
        end = min(len(raw), end + int(np.argmax(BLANK_BYTES[raw[end : end + 4096]])) if end < len(raw) else end)
        inner = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end)] - at
        found, own = _piece_hashes(raw[at:end], inner)
        starts.append(found + at)
        hashes.append(own)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def gram_hashes(words: np.ndarray, width: int, short: bool = False) -> np.ndarray:
    """Hashes of all runs of `width` words, in order; `short` gives those of whole texts that are
    shorter than a shingle, which never equal a shingle's."""
    count = max(0, len(words) - width + 1)
    grams = np.zeros(count, dtype=np.uint64)
    for step in range(width):
        grams += mix(words[step : step + count] + np.uint64(step + 1)) * np.uint64(2 * step + 1)
    return mix(grams + np.uint64(width)) if short else mix(grams)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and the offsets of each set.

    A text of one to `width` - 1 words has one shingle, its whole word sequence; a text without
    words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    grams = gram_hashes(words, width)
    sets, sizes = [], np.zeros(len(counts) + 1, dtype=np.int64)
    for row, (start, count) in enumerate(zip(offsets[:-1].tolist(), counts.tolist(), strict=True)):
        if not count:
            continue
        found = (np.unique(grams[start : start + count - width + 1]) if count >= width
                 else gram_hashes(words[start : start + count], count, short=True))
        sets.append(found)
        sizes[row + 1] = len(found)
    flat = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    return flat, np.cumsum(sizes)
