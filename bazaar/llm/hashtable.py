"""A read-only hash table from 63-bit keys to positions, looked up for whole numpy arrays at once."""

from __future__ import annotations

import numpy as np

EMPTY = np.uint64(2**64 - 1)


class HashTable:
    def __init__(self, keys: np.ndarray):
        """``keys`` must be distinct; ``find`` returns positions in it."""
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, EMPTY)
        self.places = np.zeros(1 << bits, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slot] == EMPTY
            self.keys[slot[free]] = keys[left[free]]
            done = self.keys[slot] == keys[left]
            self.places[slot[done]] = left[done]
            left, slot = left[~done], (slot[~done] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position, -1 where it isn't in the table."""
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.places[slot], -1)
        left = np.flatnonzero((there != keys) & (there != EMPTY))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            there = self.keys[slot]
            hit = there == keys[left]
            out[left[hit]] = self.places[slot[hit]]
            more = ~hit & (there != EMPTY)
            left, slot = left[more], slot[more]
        return out
