"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. In UTF-8 these six bytes never occur inside another character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that are hashed in one go; it bounds the working memory.
PIECE = 1 << 20


@dataclass
class Words:
    """Words of several texts: bytes starts[w]:ends[w] of data; text i has words first[i]:first[i+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def bytes_of(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(n: int, seed: int = 0) -> np.ndarray:
    """The first n of a fixed sequence of odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Find all words; lower turns A-Z into a-z first. between says which bytes divide words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal on every machine."""
    lengths = words.ends - words.starts
    out = np.empty(len(lengths), np.uint64)
    factors = numbers(int(lengths.max(initial=0)))
    passed = np.concatenate([[0], np.cumsum(lengths)])
    at = 0
    while at < len(lengths):
        to = max(at + 1, int(np.searchsorted(passed, passed[at] + PIECE, "right")) - 1)
        size = lengths[at:to]
        begin = passed[at:to] - passed[at]
        place = np.arange(passed[to] - passed[at]) - np.repeat(begin, size)
        chars = words.data[place + np.repeat(words.starts[at:to], size)].astype(np.uint64) + np.uint64(1)
        out[at:to] = np.add.reduceat(chars * factors[place], begin)
        at = to
    return mix(out + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A hash of each run of size consecutive words, by the run's first word; runs may cross texts."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(numbers(size, seed)):
        total += hashes[i : i + n] * factor
    return mix(total)


def windows_in_texts(first: np.ndarray, size: int) -> np.ndarray:
    """First words of all runs of size words that lie within one text."""
    whole = np.ones(int(first[-1]), bool)
    stops = first[1:]
    for back in range(1, size):
        at = stops - back
        whole[at[at >= first[:-1]]] = False
    return np.flatnonzero(whole)


def pieces(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices that gather the ranges starts[i] .. starts[i]+lengths[i] one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
