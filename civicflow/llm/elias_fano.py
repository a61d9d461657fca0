"""Elias-Fano coding of ascending integers, with selection of single values.

The low bits of each value are packed as they stand; the high bits are written in unary, which takes about two bits
a value in all. Every 256th set bit's place is kept in 32 bits, so that one value is found without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qIBI")
_STEP = 256


def encode(values: np.ndarray) -> bytes:
    """Pack ascending (ties allowed) integers; the first may be negative."""
    values = np.asarray(values, np.int64)
    base = int(values[0]) if len(values) else 0
    rest = (values - base).astype(np.uint64)
    top = int(rest[-1]) if len(values) else 0
    low = max(0, (top // max(1, len(values))).bit_length() - 1)
    bits = ((rest[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    places = (rest >> np.uint64(low)).astype(np.int64) + np.arange(len(values))
    unary = np.zeros(int(places[-1]) + 1 if len(values) else 0, np.uint8)
    unary[places] = 1
    packed = np.packbits(bits.ravel(), bitorder="little").tobytes()
    head = _HEAD.pack(base, len(values), low, len(packed))
    return head + places[::_STEP].astype("<u4").tobytes() + packed + np.packbits(unary, bitorder="little").tobytes()


class EliasFano:
    """Reads what :func:`encode` wrote."""

    def __init__(self, data: bytes):
        self._base, self._n, self._low, packed = _HEAD.unpack_from(data)
        at = _HEAD.size + 4 * -(-self._n // _STEP)
        self._marks = np.frombuffer(data, "<u4", -(-self._n // _STEP), _HEAD.size)
        self._bits = np.frombuffer(data, np.uint8, packed, at)
        self._unary = np.frombuffer(data, np.uint8, offset=at + packed)

    def __len__(self) -> int:
        return self._n

    def select(self, i: int) -> int:
        """The value at place ``i``, from the nearest mark on."""
        if not 0 <= i < self._n:
            raise IndexError(i)
        place, left = int(self._marks[i // _STEP]), i % _STEP
        start, width = place // 8, 64
        while True:  # widens only where values lie far apart
            ones = np.flatnonzero(np.unpackbits(self._unary[start : start + width], bitorder="little")) + 8 * start
            ones = ones[ones >= place]
            if len(ones) > left:
                break
            width *= 4
        first = i * self._low
        some = np.unpackbits(self._bits[first // 8 : (first + self._low) // 8 + 1], bitorder="little")
        low = sum(int(b) << k for k, b in enumerate(some[first % 8 : first % 8 + self._low]))
        return self._base + ((int(ones[left]) - i) << self._low) + low

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(self._unary, bitorder="little"))[: self._n] - np.arange(self._n)
        bits = np.unpackbits(self._bits, count=self._n * self._low, bitorder="little").reshape(self._n, self._low)
        low = (bits.astype(np.int64) << np.arange(self._low)).sum(axis=1) if self._low else 0
        return self._base + (high << self._low) + low
