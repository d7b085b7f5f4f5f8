"""A minimal perfect hash function: distinct keys get the numbers from zero on, each one its own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .words import mix, numbers

#: Places for each key that is still without one.
ROOM = 2


@dataclass
class PerfectHash:
    """Levels of bits, one after another. A key's number is the count of set bits before its own.

    On each level every key left points at a bit. Where it is the only one, the bit is set and the
    key is done; the others go on to the next level. That takes about four bits for each key.
    """

    sizes: np.ndarray
    words: np.ndarray

    @staticmethod
    def of(keys: np.ndarray) -> PerfectHash:
        """Build the function for distinct unsigned 64-bit keys."""
        sizes, levels = [], []
        while len(keys):
            size = (ROOM * len(keys) + 63) // 64 * 64
            at = places(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return PerfectHash(np.array(sizes, np.int64), np.concatenate([np.empty(0, "<u8"), *levels]))

    def __post_init__(self) -> None:
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Other keys than those it was built for get any number, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = places(keys[left], level, size) + start
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            found = (self.words[word] >> bit) & np.uint64(1) > 0
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (self.before[word] + np.bitwise_count(below))[found]
            left, start = left[~found], start + size
        return out

    def to_bytes(self) -> bytes:
        return np.array([len(self.sizes), *self.sizes], "<i8").tobytes() + self.words.tobytes()

    @staticmethod
    def from_bytes(data: bytes) -> PerfectHash:
        levels = int(np.frombuffer(data, "<i8", 1)[0])
        return PerfectHash(np.frombuffer(data, "<i8", levels, 8), np.frombuffer(data, "<u8", -1, 8 * (levels + 1)))


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where keys point on a level of so many bits."""
    return (mix(keys ^ numbers(level + 1)[level]) % np.uint64(size)).astype(np.int64)
