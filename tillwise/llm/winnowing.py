"""Winnowing of hash sequences: equal windows choose equal minima."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def chained(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive values; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    factor, size, block, out, taken = int(FACTOR), 1, hashes, None, 0
    while n:
        power = np.uint64(factor)
        if n & 1:
            out = block if out is None else out[: len(block) - taken] * power + block[taken:]
            taken += size
        n >>= 1
        if n:
            block = block[:-size] * power + block[size:]
            size, factor = 2 * size, factor * factor % 2**64
    return out


def runs_of_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest value in each ``width`` consecutive ones, as runs: first window and value of each run."""
    if len(values) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, size = values, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return starts, least[starts]
