"""Elias-Fano coding of ascending numbers.

``n`` numbers below ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every
number stand in a packed array; the high bits are counted in unary, so that the k-th one bit
of the second array gives the k-th number. Every ``STEP``-th one bit is indexed, which makes
reading one number a short search.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

STEP = 256


@dataclass(frozen=True)
class EliasFano:
    n: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code ascending non-negative integers; equal neighbours are allowed."""
        values = np.asarray(values, np.int64)
        n = len(values)
        if n == 0:
            return cls(0, 0, b"", b"")
        if values[0] < 0 or np.any(values[1:] < values[:-1]):
            raise ValueError("values must ascend from zero or more")
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel()).tobytes(), np.packbits(high).tobytes())

    @cached_property
    def _counts(self) -> np.ndarray:
        """One bits before each block of STEP bytes."""
        per_byte = np.bitwise_count(np.frombuffer(self.high, np.uint8)).astype(np.int64)
        blocks = np.add.reduceat(per_byte, np.arange(0, len(per_byte), STEP))
        return np.concatenate([[0], np.cumsum(blocks)])

    def select(self, k: int) -> int:
        """The k-th number, without decoding the others."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        block = int(np.searchsorted(self._counts, k, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[block * STEP : (block + 1) * STEP])
        one = block * STEP * 8 + int(np.flatnonzero(bits)[k - self._counts[block]])
        first = k * self.low_bits
        part = np.frombuffer(self.low, np.uint8)[first // 8 : (first + self.low_bits + 7) // 8]
        bits = np.unpackbits(part)[first % 8 : first % 8 + self.low_bits]
        return ((one - k) << self.low_bits) + sum(int(b) << i for i, b in enumerate(bits))

    def decode(self) -> np.ndarray:
        """All numbers."""
        if self.n == 0:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))[: self.n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8))[: self.n * self.low_bits]
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.low_bits) + low
