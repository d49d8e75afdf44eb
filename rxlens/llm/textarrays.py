"""Texts of an Arrow column as flat numpy arrays: words, word hashes and word windows.

Python-side operators work on whole batches at once. A batch is cut into slices of about a
megabyte so that the working arrays stay small however many rows a batch holds; one very long
text forms a slice of its own. Words are maximal runs of bytes other than space and 0x09-0x0D.

Words and windows are compared by 64-bit hashes. Word hashes are polynomials over random byte
values (A-Z count as a-z), taken from one running sum over the slice and then mixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 3  # odd, and odd after halving one less: anagrams keep distinct low bits
_CASED_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES = _CASED_VALUES[LOWER]
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``length``."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > 8 * SLICE_BYTES:  # one huge text: not kept
            return tables
        _powers[:] = tables
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (first row, bytes, bounds); a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of a slice: ``hashes``, byte positions ``starts`` and ``ends``, and ``bounds``,
    the range of words of each text. With ``cased``, A-Z and a-z differ."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, cased: bool = False):
        inside = ~IS_SPACE[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = bounds[1:-1]
        at = edges[edges < len(data)]
        starts[at] = inside[at]
        at = edges[edges > 0] - 1
        ends[at] = inside[at]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.starts, bounds)
        powers, self._inverses = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_CASED_VALUES if cased else _BYTE_VALUES)[data] * powers[: len(data)], out=self._sums[1:])
        self.hashes = self.between(self.starts, self.ends)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges; equal bytes (A-Z as a-z) have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and the range of windows of each text.

    A text with fewer words has one window, its whole sequence; one without words has none.
    """
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(sizes)]
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], sizes)
    last = np.repeat(words.bounds[1:], sizes)
    hashes = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        value = words.hashes[np.minimum(at, len(words.hashes) - 1)] if len(first) else hashes
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(at < last, value, np.uint64(0)))
    return hashes, bounds


def range_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of ranges of ``values``, from their starts and ends."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.append(np.uint64(0), np.cumsum(values * powers[: len(values)]))
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverses[starts])


def as_long(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark longs."""
    return np.ascontiguousarray(values).view(np.int64)
