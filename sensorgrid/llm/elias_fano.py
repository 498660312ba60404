"""Ascending whole numbers in about two bits each above their information content, searched without unpacking.

A number's low bits lie in one packed array. Its high bits are written in
unary: a one for each number, after as many zeros as the high part has. The
layout is flat, so a sequence is read in place from any buffer: a memory-mapped
file, or bytes that came with a row.
"""

from __future__ import annotations

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
_SELECT = np.zeros((256, 8), dtype=np.uint8)
for _b in range(256):
    _set = [k for k in range(8) if _b >> k & 1]
    _SELECT[_b, : len(_set)] = _set
MOST_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """The bytes of ascending values from 0 up to 2**63 - 1; repeats are allowed."""
    values = np.asarray(values, dtype=np.int64)
    n = len(values)
    low = min(MOST_LOW_BITS, max(0, ((int(values[-1]) + 1) // n).bit_length() - 1)) if n else 0
    highs = np.zeros(n + (int(values[-1]) >> low) + 1 if n else 1, dtype=bool)
    highs[(values >> low) + np.arange(n)] = True
    # eight numbers of so many low bits fill as many bytes
    rest = np.zeros(-(-n // 8) * 8, dtype=np.uint64)
    rest[:n] = (values & ((1 << low) - 1)).astype(np.uint64)
    packed = np.zeros((len(rest) // 8, low + 8), dtype=np.uint8)
    for k, column in enumerate(rest.reshape(-1, 8).T):
        at, shift = divmod(k * low, 8)
        column = column << np.uint64(shift)
        for byte in range((low + shift + 7) // 8):
            packed[:, at + byte] |= (column >> np.uint64(8 * byte)).astype(np.uint8)
    high_bytes = np.packbits(highs, bitorder="little")
    head = np.array([n, low, len(high_bytes)], dtype="<i8")
    return b"".join([head.tobytes(), high_bytes.tobytes(), np.ascontiguousarray(packed[:, :low]).tobytes(), bytes(8)])


class Ascending:
    """A sequence in ``buffer``, as ``encode`` wrote it. All methods take and return whole arrays."""

    def __init__(self, buffer):
        n, low, size = np.frombuffer(buffer, "<i8", 3).tolist()
        self.size, self._low = n, low
        self._highs = np.frombuffer(buffer, np.uint8, size, 24)
        rest = np.frombuffer(buffer, np.uint8, offset=24 + size)
        self._lows = np.ndarray(len(rest) - 7, "<u8", rest, strides=(1,))
        self._ones = np.cumsum(_ONES[self._highs], dtype=np.int64)
        self._zeros = 8 * np.arange(1, size + 1) - self._ones

    def _select(self, k: np.ndarray, sums: np.ndarray, flip: int) -> np.ndarray:
        byte = np.searchsorted(sums, k, side="right")
        before = np.where(byte > 0, sums[byte - 1], 0)
        return 8 * byte + _SELECT[self._highs[byte] ^ flip, k - before]

    def _rest(self, k: np.ndarray) -> np.ndarray:
        at = k * self._low
        return ((self._lows[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self._low) - 1)).astype(np.int64)

    def at(self, k: np.ndarray) -> np.ndarray:
        """The values at places ``k``."""
        return (self._select(k, self._ones, 0) - k) << self._low | self._rest(k)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that is not below each value, and whether it equals the value."""
        high, rest = values >> self._low, values & ((1 << self._low) - 1)
        beyond = high >= (self._zeros[-1] if self.size else 0)
        high = np.where(beyond, 0, high)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), self._zeros, 0xFF) - high + 1, 0) if self.size else np.zeros_like(high)
        end = self._select(high, self._zeros, 0xFF) - high if self.size else start
        low, top = start.copy(), end.copy()
        while len(open_ := np.flatnonzero(low < top)):
            middle = (low[open_] + top[open_]) >> 1
            less = self._rest(middle) < rest[open_]
            low[open_[less]] = middle[less] + 1
            top[open_[~less]] = middle[~less]
        equal = np.zeros(len(values), dtype=bool)
        inside = np.flatnonzero((low < end) & ~beyond)
        equal[inside] = self._rest(low[inside]) == rest[inside]
        return np.where(beyond, self.size, low), equal
