"""Utilities for spans: half-open ranges of positions in a text.

Between tasks, a span is packed into one bigint (start in the high bits, end in the low bits), so a list of
spans is a flat array that sorts by position. Operators return spans as structs of ``start`` and ``end``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftright, struct, transform

_END_BITS = 32
_END_MASK = (1 << _END_BITS) - 1


def pack(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << _END_BITS | ends


def unpack(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> _END_BITS, spans & _END_MASK


def merge(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = unpack(np.sort(spans))
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (max_ends[gaps], max_ends[-1:])
    )


def outside(symbols: Sequence, starts: np.ndarray, ends: np.ndarray) -> list[Sequence]:
    """Return the slices of ``symbols`` before, between and after sorted, disjoint spans."""
    return [
        symbols[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), None])
    ]


def pack_column(start: Column, end: Column) -> Column:
    return shiftleft(start.cast("bigint"), _END_BITS) + end


def as_structs(spans: Column) -> Column:
    return transform(
        spans,
        lambda span: struct(
            shiftright(span, _END_BITS).alias("start"),
            span.bitwiseAND(_END_MASK).alias("end"),
        ),
    )
