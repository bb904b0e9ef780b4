"""Elias-Fano encoding of sorted integers, using about 2 + log2(mean gap) bits per value.

The low bits of each value are bit-packed contiguously. The high parts are stored in a bit vector where
value n sets the bit at position (high part + n). Sampling these positions lets ``select`` decode a range
without scanning the vector from the start.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 256
# Header fields: value count, size of the high-bits vector in bytes, and low bits per value.
_HEADER_FORMAT = "<IIB"


def _bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : (end + 7) // 8], bitorder="little")
    return unpacked[start % 8 :][: end - start]


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of up to 2**30 unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano values must not fall.")
        count = len(values)
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(count, 64)
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros(positions.max(initial=-1) + 1, bool)
        highs[positions] = True
        return cls(
            count,
            low_bits,
            positions[::_SAMPLE_STEP].astype("<u4"),
            np.packbits(bits[:, :low_bits], bitorder="little"),
            np.packbits(highs, bitorder="little"),
        )

    def select(self, start: int, end: int) -> np.ndarray:
        """Return the values at indices ``[start, end)``, decoding only the blocks that overlap the range."""
        if not 0 <= start <= end <= self.count:
            raise IndexError(
                f"There are {self.count} values, so none from {start} to {end}."
            )
        if start == end:
            return np.empty(0, np.uint64)
        start_bit = int(self.samples[start // _SAMPLE_STEP])
        next_sample = (end - 1) // _SAMPLE_STEP + 1
        end_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = (
            start_bit
            + np.flatnonzero(_bits(self.highs, start_bit, end_bit))[
                start % _SAMPLE_STEP :
            ][: end - start]
        )
        bits = _bits(self.lows, start * self.low_bits, end * self.low_bits)
        lows = bits.reshape(end - start, self.low_bits) @ (
            1 << np.arange(self.low_bits, dtype=np.uint64)
        )
        return (positions - np.arange(start, end)).astype(
            np.uint64
        ) << self.low_bits | lows

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.highs), self.low_bits)
        return b"".join(
            (header, self.samples.tobytes(), self.lows.tobytes(), self.highs.tobytes())
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple[EliasFano, int]:
        """Deserialize the sequence at ``offset`` and return it with the offset of the next unread byte."""
        count, high_bytes, low_bits = struct.unpack_from(_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        arrays = []
        layout = (
            ("<u4", -(-count // _SAMPLE_STEP)),
            ("u1", -(-count * low_bits // 8)),
            ("u1", high_bytes),
        )
        for dtype, length in layout:
            arrays.append(np.frombuffer(data, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(count, low_bits, *arrays), offset
