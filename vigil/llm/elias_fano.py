"""Elias-Fano coding of ascending whole numbers, searched many at a time."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def _nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Position of the set bit number ``n`` (from 0) in each 64-bit word."""
    place, n = np.zeros(len(words), np.int64), n.copy()
    for width in (32, 16, 8, 4, 2, 1):
        low = words & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low).astype(np.int64)
        above = n >= ones
        n -= np.where(above, ones, 0)
        place += np.where(above, width, 0)
        words = np.where(above, words >> np.uint64(width), low)
    return place


class EliasFano:
    """Ascending numbers below 2**63 in about ``2 + log2(range / n)`` bits each.

    The low bits of each number are packed side by side. The high bits are a bit vector
    with one set bit per number and one clear bit per step of the high part.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, width: int, n: int):
        self.low, self.high, self.width, self.n = low, high, width, n
        self.ones = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        high = np.zeros((n + (top >> width)) // 64 + 2, np.uint64)
        place = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        np.bitwise_or.at(high, place >> 6, ONE << (place & 63).astype(np.uint64))
        low = np.zeros(n * width // 64 + 2, np.uint64)
        rest, at = values & np.uint64((1 << width) - 1), np.arange(n) * width
        shift = (at & 63).astype(np.uint64)
        np.bitwise_or.at(low, at >> 6, rest << shift)
        over = shift + np.uint64(width) > 64
        np.bitwise_or.at(low, (at[over] >> 6) + 1, rest[over] >> (np.uint64(64) - shift[over]))
        return cls(low, high, width, n)

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.width
        shift = (at & 63).astype(np.uint64)
        # The second shift is split in two, as a shift by 64 is undefined.
        both = (self.low[at >> 6] >> shift) | (self.low[(at >> 6) + 1] << ONE << (np.uint64(63) - shift))
        return both & np.uint64((1 << self.width) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        word = np.searchsorted(self.ones, i, side="right") - 1
        place = word * 64 + _nth_one(self.high[word], i - self.ones[word])
        return ((place - i).astype(np.uint64) << np.uint64(self.width)) | self._low(i)

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number not below each ``x`` (``n`` if none), and whether it equals ``x``."""
        x = x.astype(np.uint64)
        part, rest = (x >> np.uint64(self.width)).astype(np.int64), x & np.uint64((1 << self.width) - 1)
        inside = part < self.zeros[-1]
        part = np.where(inside, part, 0)
        i, found = np.where(inside, self._below(part), self.n), np.zeros(len(x), bool)
        bit = i + part
        # Numbers with the same high part ascend by their low bits.
        active = np.flatnonzero(inside & ((self.high[bit >> 6] >> (bit & 63).astype(np.uint64)) & ONE == 1))
        first, end, rest = i[active], self._below(part[active] + 1), rest[active]
        last = end.copy()
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) >> 1
            below = self._low(middle) < rest[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
        i[active] = first
        some = np.flatnonzero(first < end)
        found[active[some]] = self._low(first[some]) == rest[some]
        return i, found

    def _below(self, part: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below each ``part``."""
        before = np.maximum(part - 1, 0)  # the clear bit that ends the part before
        word = np.searchsorted(self.zeros, before, side="right") - 1
        return np.where(part > 0, word * 64 + _nth_one(~self.high[word], before - self.zeros[word]) - before, 0)
