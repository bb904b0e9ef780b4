"""Executor-side NumPy helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


def hash_windows(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a signed 64-bit hash of each sliding window of symbols, in log(window_size) passes."""
    if len(symbols) < window_size:
        return np.empty(0, np.int64)
    hashes = symbols.astype(np.uint64, copy=False)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = (
            hashes[:-step] * pow(_HASH_MULTIPLIER, current_size, 1 << 64)
            + hashes[step:]
        )
        current_size += step
    hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return (hashes ^ (hashes >> 29)).view(np.int64)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for all pairs."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )
