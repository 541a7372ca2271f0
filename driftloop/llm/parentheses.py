"""Trees as balanced parentheses in NumPy arrays: where subtrees end and what they hold."""

from __future__ import annotations

import numpy as np


def closing(steps: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each parenthesis that opens at ``opens`` is closed.

    ``steps`` holds 1 for an opening and -1 for a closing parenthesis. The excess of openings over
    closings is kept as a tree of minimums over blocks of 1, 2, 4 ... places. From each opening
    the search climbs until a block to its right falls below the opening's excess, then
    descends to the first place that does.
    """
    excess = np.cumsum(steps, dtype=np.int64)
    size = 1 << max(1, int(len(steps) - 1).bit_length())
    least = np.full(2 * size, np.iinfo(np.int64).max)
    least[size:size + len(steps)] = excess
    half = size
    while half > 1:
        half //= 2
        least[half:2 * half] = np.minimum(least[2 * half:4 * half:2], least[2 * half + 1:4 * half:2])
    wanted, block = excess[opens], opens + size
    climbing = np.arange(len(opens))
    while len(climbing):
        here = block[climbing]
        right = (here % 2 == 0) & (least[here + 1] < wanted[climbing])
        block[climbing] = np.where(right, here + 1, here // 2)
        climbing = climbing[~right]
    while np.any(low := block < size):
        block[low] = 2 * block[low] + (least[2 * block[low]] >= wanted[low])
    return block - size


def least_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least value in each non-empty range, from minimums over 1, 2, 4 ... neighbours."""
    out, width = np.empty(len(starts), values.dtype), 1
    while len(values):
        here = np.flatnonzero((ends - starts >= width) & (ends - starts < 2 * width))
        out[here] = np.minimum(values[starts[here]], values[ends[here] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return out
