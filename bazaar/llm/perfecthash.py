"""A minimal perfect hash table: distinct keys to slots without a gap, looked up for many keys at once."""

from __future__ import annotations

import numpy as np
import xxhash

# Bits for each key that is still without a slot of its own, by level.
ROOM = 2


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    x = digests[:, 0] + np.uint64(level) * digests[:, 1]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Slots 0 to n - 1 for n distinct keys.

    Every level has a row of bits, twice as many as keys left. A key that no
    other meets at its bit sets it; the rest go on to the next level. A key's
    slot is the number of set bits before its own. The keys themselves are
    stored by slot, so a key that was never put in isn't taken for another.
    """

    def __init__(self, keys: list[bytes]):
        digests, left, slots, filled = _digests(keys), np.arange(len(keys)), np.zeros(len(keys), np.int64), 0
        self.words: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        while len(left):
            size = 64 * (1 + ROOM * len(left) // 64)
            place = _places(digests[left], len(self.words), size)
            alone = np.bincount(place, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            self.words.append(words)
            self.before.append(filled + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words))
            own = alone[place]
            slots[left[own]] = self._slots(len(self.words) - 1, place[own])
            filled, left = filled + int(own.sum()), left[~own]
        self.keys = np.empty(len(keys), object)
        self.keys[slots] = np.fromiter(keys, object, len(keys))

    def __len__(self) -> int:
        return len(self.keys)

    def _slots(self, level: int, place: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[level][place >> 6] + np.bitwise_count(self.words[level][place >> 6] & below)

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Each key's slot, -1 for keys that aren't in the table."""
        digests, left, out = _digests(keys), np.arange(len(keys)), np.full(len(keys), -1)
        for level, words in enumerate(self.words):
            place = _places(digests[left], level, 64 * len(words))
            here = (words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
            out[left[here]] = self._slots(level, place[here])
            left = left[~here]
        found = np.flatnonzero(out >= 0)
        same = np.fromiter((keys[k] == stored for k, stored in zip(found.tolist(), self.keys[out[found]], strict=True)), bool, len(found))
        out[found[~same]] = -1
        return out
