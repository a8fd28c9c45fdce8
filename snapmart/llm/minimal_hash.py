"""A minimal perfect hash: n known keys get the numbers 0 to n - 1, none twice.

Keys are thrown into a bit array of about twice their number; those that land
alone keep their bit, the others go on to a smaller array with another hash. A
key's number is the number of set bits before its own (Limasset et al., 2017).
The arrays take some four bits a key; the keys themselves are kept in the order
of their numbers, so that a key that was never seen is told from the known ones.
"""

from __future__ import annotations

import numpy as np

ROOM = 2


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of 64-bit keys, another one for each level."""
    h = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class MinimalHash:
    """Numbers of distinct 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # size, words of 64 bits, set bits before each word
        left, before = np.asarray(keys, dtype=np.int64), 0
        while len(left):
            words = max(1, -(-ROOM * len(left) // 64))
            at = _mixed(left, len(self.levels)) % np.uint64(64 * words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((64 * words, bits, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            left = left[~alone[at.astype(np.int64)]]
        self.keys = np.zeros(before, dtype=np.int64)
        self.keys[self._numbers(np.asarray(keys, dtype=np.int64))] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            at = _mixed(keys[left], level) % np.uint64(size)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            here = (bits[word] >> bit) & np.uint64(1) == 1
            lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            numbers[left[here]] = (before[word] + np.bitwise_count(lower))[here]
            left = left[~here]
        return numbers

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not among the known ones."""
        numbers = self._numbers(keys)
        if len(self.keys):
            numbers[self.keys[numbers] != keys] = -1
        return numbers
