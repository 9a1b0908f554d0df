"""Words of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a run of bytes other than space and the five control characters from
tab to carriage return.  Its hash is a polynomial over its bytes, taken from one
running sum over the whole batch, so no word is ever made into an object of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together.  One longer text makes a larger piece of its own.
PIECE_BYTES = 1 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32

_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as longer pieces come."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for i, base in enumerate(self.bases):
                steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
                steps[0] = 1
                self.tables[i] = np.cumprod(steps, dtype=np.uint64)
        return self.tables[0], self.tables[1]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows ``(first, last + 1, bytes, offsets)`` of up to ``limit`` bytes; null is empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    at = np.frombuffer(where, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, min(last, n), data[at[first] : at[min(last, n)]], at[first : min(last, n) + 1] - at[first]
        first = min(last, n)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and for each text the index of its first word (one more entry at the end)."""
    solid = ~_BLANK[data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    start[cuts] = solid[cuts]
    end[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``lower`` takes A-Z as a-z."""
    power, inverse = _byte_powers.upto(len(data) + 1)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * power[: len(data)], out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, also of runs that cross texts."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _word_powers.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[: len(words)], out=sums[1:])
    return scrambled((sums[length:] - sums[:n]) * inverse[:n])


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of words from ``starts`` up to ``ends``, equal for equal runs."""
    power, inverse = _word_powers.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[: len(words)], out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
