"""Words and their hashes, for many texts at once, straight from UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import numpy as np

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Lower case for A to Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_random = np.random.default_rng(7)
BYTE_CODES = _random.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_FACTORS = _random.integers(1, 2 ** 63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)

_powers = np.ones(1, np.uint64)


def _base_powers(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * length, BASE, np.uint64)]))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the number of words before each text."""
    inside = ~WHITE[data]
    text_starts = np.zeros(len(data) + 1, bool)
    text_starts[offsets] = True
    edges = np.concatenate([[False], inside, [False]])
    starts = np.flatnonzero(inside & (text_starts[:-1] | ~edges[:-2]))
    ends = np.flatnonzero(inside & (text_starts[1:] | ~edges[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each (non-empty) span."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(before, lengths)
    values = BYTE_CODES[data[place + np.repeat(starts, lengths)]]
    values *= _base_powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, before))


def word_windows(hashes: np.ndarray, before: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``size`` words within a text."""
    first = np.arange(len(hashes))
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    first = first[first + size <= before[1:][text]]
    windows = np.zeros(len(first), np.uint64)
    for k in range(size):
        windows += hashes[first + k] * WORD_FACTORS[k]
    return mix(windows), first


def per_text(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sum of the words' values in each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[before[1:]] - total[before[:-1]]
