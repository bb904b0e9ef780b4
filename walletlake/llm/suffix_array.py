"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, a common shift smaller than the period moves both onto sampled positions. Once the
sampled suffixes are ranked, two suffixes that match for one period can be compared with two rank lookups,
regardless of their common prefix length. Each bucket of suffixes can therefore be sorted independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from walletlake.llm.arrays import mark_run_starts

# A perfect difference cover: each remainder modulo the period is the difference of two of its members.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_KEY_BYTES = 5
_KEY_BITS = 8 * _KEY_BYTES
# Block size is limited by the bits left for a suffix's index in a signed 64-bit sort key.
MAX_BLOCK_BYTES = 1 << (63 - _KEY_BITS)

_IS_SAMPLED_AT_SHIFT = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (
    _IS_SAMPLED_AT_SHIFT[:, None, :] & _IS_SAMPLED_AT_SHIFT[None, :, :]
).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _PartialOrder:
    """Partially sorted suffix positions. Tied positions share a ``run`` value: their run's start index."""

    def __init__(self, positions: np.ndarray) -> None:
        self.positions = positions.copy()
        self.run = np.zeros(len(positions), np.int64)
        self.tied_slots = np.arange(len(positions))

    def tied(self) -> np.ndarray:
        return self.positions[self.tied_slots]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run by ``keys``, which has one entry per ``tied`` position."""
        slots = self.tied_slots
        composite_keys = self.run[slots] << _KEY_BITS | keys
        order = np.argsort(composite_keys)
        self.positions[slots] = self.positions[slots[order]]
        is_run_start = mark_run_starts(composite_keys[order])
        self.run[slots] = np.maximum.accumulate(slots * is_run_start)
        self.tied_slots = slots[~(is_run_start & np.roll(is_run_start, -1))]


class SuffixSorter:
    """Sorts any subset of the suffixes of a text block."""

    def __init__(self, text: bytes) -> None:
        if len(text) > MAX_BLOCK_BYTES:
            raise ValueError(
                f"A block holds at most {MAX_BLOCK_BYTES} bytes, not {len(text)}."
            )
        self._size = len(text)
        padded = text + bytes(PERIOD + 8)
        self._eight_bytes = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=(1,))
        self._rank_sample()

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets, range-partitioned by prefix."""
        prefixes = self._key(positions)
        splitters = np.unique(np.sort(prefixes)[bucket_size::bucket_size]).tolist()
        for low, high in zip([0, *splitters], [*splitters, 1 << _KEY_BITS]):
            yield self._sorted(positions[(prefixes >= low) & (prefixes < high)])

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return (self._eight_bytes[positions] >> (64 - _KEY_BITS)).astype(np.int64)

    def _by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions)
        for depth in range(0, PERIOD, _KEY_BYTES):
            order.refine(self._key(order.tied() + depth))
        return order

    @staticmethod
    def _sample_index(positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return (
            periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
        )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Positions past the end rank lowest, so shorter suffixes sort first."""
        ranks = self._ranks.take(self._sample_index(positions), mode="clip")
        return (
            np.where(positions < self._size, ranks, self._size - 1 - positions)
            + 4 * MAX_BLOCK_BYTES
        )

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. Positions shifted by whole periods stay in the sample."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = self._by_first_period(sample[sample < self._size])
        self._ranks = np.empty(len(order.positions), np.int64)
        self._ranks[self._sample_index(order.positions)] = order.run
        depth = PERIOD
        while len(slots := order.tied_slots):
            order.refine(self._rank(order.tied() + depth))
            self._ranks[self._sample_index(order.positions[slots])] = order.run[slots]
            depth *= 2

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first period, then break remaining ties with a vectorized quicksort on sample ranks."""
        order = self._by_first_period(positions)
        rng = np.random.default_rng(0)
        while len(tied := order.tied()):
            run_starts = np.flatnonzero(mark_run_starts(order.run[order.tied_slots]))
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(
                tied[run_starts + rng.integers(run_lengths)], run_lengths
            )
            shift = _COMMON_SHIFT[tied % PERIOD, pivots % PERIOD]
            order.refine(
                np.sign(self._rank(tied + shift) - self._rank(pivots + shift)) + 1
            )
        return order.positions
