"""Elias-Fano coding of non-decreasing integers: near-minimal space with direct access.

Each value is cut into low bits, stored side by side, and high bits,
stored as a bitmap in which value i sets bit (high + i). Finding value i
means finding the i-th set bit; the position of every STEP-th one is kept
so that a lookup scans a few bytes. A sequence of n values below u takes
about 2 + log2(u / n) bits per value.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

STEP = 256
_HEAD = struct.Struct("<qqqqq")


@dataclass
class EliasFano:
    """A coded sequence: its length, smallest value, low-bit width and three bit tables."""

    count: int
    base: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Codes non-decreasing 64-bit integers; they may be negative or repeat."""
        n = len(values)
        base = int(values[0]) if n else 0
        rest = values.astype(np.int64).view(np.uint64) - np.uint64(base & (1 << 64) - 1)
        span = int(rest[-1]) + 1 if n else 0
        width = max(0, (span // n).bit_length() - 1) if n else 0
        bits = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        places = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
        ones = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        ones[places] = 1
        return cls(n, base, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(ones, bitorder="little"), places[::STEP].astype(np.int64))

    def _lows(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.width, last * self.width
        bits = np.unpackbits(self.low[a // 8:(b + 7) // 8], bitorder="little")[a % 8:a % 8 + b - a]
        return bits.reshape(last - first, self.width) @ (1 << np.arange(self.width, dtype=np.int64))

    def select(self, first: int, last: int) -> np.ndarray:
        """Values first..last-1, touching only the bits that hold them."""
        first, last = max(first, 0), min(last, self.count)
        if first >= last:
            return np.zeros(0, np.int64)
        start = int(self.samples[first // STEP])
        stop_at = (last + STEP - 1) // STEP
        stop = int(self.samples[stop_at]) if stop_at < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8:stop // 8 + 1], bitorder="little")
        bits[:start % 8] = 0
        skipped = first % STEP
        places = np.flatnonzero(bits)[skipped:skipped + last - first] + start // 8 * 8
        return ((places - np.arange(first, last)) << self.width) + self._lows(first, last) + self.base

    def to_bytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.samples.astype("<i8").tobytes()]
        return _HEAD.pack(self.count, self.base, self.width, len(parts[0]), len(parts[1])) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, base, width, low, high = _HEAD.unpack_from(data)
        at = _HEAD.size
        table = np.frombuffer(data, np.uint8)
        return cls(count, base, width, table[at:at + low], table[at + low:at + low + high],
                   np.frombuffer(data, "<i8", offset=at + low + high))
