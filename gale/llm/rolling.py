"""Vectorised rolling hashes over packed texts, used inside Spark tasks.

The texts of one Arrow batch lie end to end in one byte array and are worked on in slices of
bounded size, so a task's memory depends on the slice and on its longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 19
# Anchor choice compares the upper 44 bits of hashes; the lower 20 carry the position inside a block.
_BLOCK = 1 << 19
_LOW = U64((1 << 20) - 1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Bijective 64-bit mixer: neighbouring inputs give unrelated outputs."""
    x = x + U64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Base:
    """Powers of an odd number modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, number: int):
        self.number, self.inverse = number, pow(number, -1, 2**64)
        self.up = self.down = np.ones(1, U64)

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            m = max(n, 2 * len(self.up))
            self.up, self.down = (np.concatenate([np.ones(1, U64), np.cumprod(np.full(m - 1, b, U64), dtype=U64)])
                                  for b in (self.number, self.inverse))
        return self.up[:n], self.down[:n]


BASES = (Base(0x9E3779B97F4A7C15), Base(0xC2B2AE3D27D4EB4F))


def _sums(values: np.ndarray, base: Base) -> np.ndarray:
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * base.powers(len(values))[0], out=total[1:])
    return total


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every pair; equal ranges hash alike wherever they lie."""
    total = _sums(values, BASES[0])
    return mix((total[ends] - total[starts]) * BASES[0].powers(len(values) + 1)[1][starts])


def window_hashes(values: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive values, one per start."""
    if len(values) < width:
        return np.zeros(0, U64)
    total = _sums(values, BASES[which])
    return mix((total[width:] - total[:-width]) * BASES[which].powers(len(values) - width + 1)[1], which)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


class Anchors(NamedTuple):
    """One entry per window that lies inside one text."""

    start: np.ndarray  # first value of the window
    text: np.ndarray  # number of the text that holds it
    at: np.ndarray  # position of the window's anchor
    value: np.ndarray  # hash of the anchor


def window_anchors(values: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> Anchors:
    """Choose in every window its anchor: the run of ``gram`` values with the smallest hash, the first of equals.

    Equal windows choose the same anchor at the same place, whatever surrounds them, and most
    neighbouring windows share theirs.
    """
    n, span = max(0, len(values) - width + 1), width - gram + 1
    grams, at = window_hashes(values, gram), np.zeros(n, np.int64)
    for low in range(0, n, _BLOCK):
        part = grams[low: min(n, low + _BLOCK) + span - 1]
        part = (part & ~_LOW) | np.arange(len(part), dtype=U64)
        at[low: low + _BLOCK] = (window_minima(part, span) & _LOW).astype(np.int64) + low
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    start = np.flatnonzero(np.arange(n) + width <= bounds[1:][text]) if n else at
    return Anchors(start, text[start], at[start], grams[at[start]])


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = mix(np.arange(256, dtype=U64), 9)


def byte_values(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random-looking number for each byte, and the texts' bounds in bytes."""
    return _BYTE_VALUES[data], bounds


def word_values(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the texts' bounds in words. Words are runs without space, tab or line breaks."""
    if not len(data):
        return np.zeros(0, U64), np.zeros_like(bounds)
    inside = ~space[data]
    edge = np.empty(len(data) + 1, bool)  # a word starts or ends before this byte
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    joined = bounds[(bounds > 0) & (bounds < len(data))]
    joined = np.unique(joined[inside[joined] & inside[joined - 1]])  # one text's last word touches the next one's first
    at = np.sort(np.r_[np.flatnonzero(edge), joined, joined])
    starts, ends = at[0::2], at[1::2]
    return range_hashes(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, bounds)


def packed(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: (first row, UTF-8 bytes, row bounds in them); a null text is empty.

    A slice holds whole texts of about ``limit`` bytes in all, or one longer text.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row]: bounds[last]], bounds[row: last + 1] - bounds[row]
        row = last


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))
