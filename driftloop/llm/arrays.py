"""Whole columns of text as NumPy arrays: words, rolling hashes and sliding windows.

Python workers receive Arrow batches. The functions here cut a batch into runs whose arrays
fit a processor's cache, and stay small however many the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 17
HASH_BASE = 0x9E3779B97F4A7C15


def text_runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts of about ``limit`` bytes, at least one text each.

    Yields the first row, the row after the last, the UTF-8 bytes of the run and the byte
    at which each text starts, with the run's length at the end. A null is an empty text.
    """
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, last, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a run, and the index of each text's first word.

    Words are maximal stretches without ASCII white space; none spans two texts.
    """
    inside = np.ones(256, bool)
    inside[[9, 10, 11, 12, 13, 32]] = False
    edge = np.zeros(len(data) + 1, np.int8)
    full = inside[data].view(np.int8)
    edge[:-1] += full
    edge[1:] -= full
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    inner = bounds[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    cut = inner[(full[inner - 1] == 1) & (full[inner] == 1)] if len(inner) else inner
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one; never zero for a non-zero value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """64-bit polynomial hashes of any stretch of a sequence, from one running sum."""

    def __init__(self) -> None:
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(HASH_BASE))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.powers):
            size = len(values) + len(values) // 4 + 1
            for name, base in (("powers", HASH_BASE), ("inverses", pow(HASH_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        return sums

    def stretches(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((prefix[ends] - prefix[starts]) * self.inverses[starts])

    def windows(self, values: np.ndarray, length: int) -> np.ndarray:
        """Hash of each ``length`` consecutive values."""
        prefix = self.prefix(values)
        n = max(0, len(values) - length + 1)
        return mixed((prefix[length:length + n] - prefix[:n]) * self.inverses[:n])


def sliding(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` (minimum or maximum) over each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = combine(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return combine(values[:len(values) - rest], values[rest:]) if rest else values


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``length`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
