"""Minimal perfect hashing: distinct keys to places 0 to n - 1, without storing the keys."""

from __future__ import annotations

import numpy as np

from vigil.llm.words import mix

ONE, SLOTS_PER_KEY = np.uint64(1), 2


class PerfectHash:
    """Levels of bits: a key has the first bit that no other key of its level shares.

    Its place is the number of set bits before that one. Keys that share a bit go on to the
    next, smaller level. All levels together take about four bits a key.
    """

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct whole numbers below 2**64."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, before = keys.astype(np.uint64), 0
        while len(rest):
            size = -(-len(rest) * SLOTS_PER_KEY // 64) * 64
            slot = self._slots(rest, len(self.levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = before + np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))
            self.levels.append((bits, ranks))
            before, rest = int(ranks[-1]), rest[~alone[slot]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level * 0x9E3779B97F4A7C15 + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; any place or -1 for keys that were not given."""
        keys = keys.astype(np.uint64)
        places, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            slot = self._slots(keys[open_], level, len(bits) * 64)
            word, bit = bits[slot >> 6], (slot & 63).astype(np.uint64)
            here = (word >> bit) & ONE == 1
            before = np.bitwise_count(word & ((ONE << bit) - ONE)).astype(np.int64)
            places[open_[here]] = (ranks[slot >> 6] + before)[here]
            open_ = open_[~here]
        return places
