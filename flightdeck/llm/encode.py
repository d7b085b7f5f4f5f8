"""Encoding texts word by word: each distinct word of a slice is encoded once.

For tokenizers that ignore white space between words, the tokens of a text are those of its
words one after another. Texts repeat few distinct words, so encoding those and gathering their
tokens with numpy saves most of the work.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

import tokenizers

from .blocks import find
from .words import pieces, split_words, word_hashes

#: Words whose tokens a task remembers; it starts anew beyond that.
REMEMBERED = 500_000

#: Stands between words that go to a tokenizer together, which takes less time than one by one.
SEPARATOR = "\0"
TOGETHER = 100


class WordEncoder:
    """Encode slices of texts with a function from distinct words to their token ids."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """encode gives the ids of all words one after another, and the number of ids of each."""
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.place = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the ids of text i as ids[first[i]:first[i+1]]."""
        words = split_words(texts)
        if not len(words.starts):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        keys, which = np.unique(word_hashes(words), return_inverse=True)
        if len(self.known) + len(keys) > REMEMBERED:
            self.forget()
        new = ~find(self.known, keys)[1]
        if new.any():
            at = np.empty(len(keys), np.int64)
            at[which] = np.arange(len(which))
            self.learn(keys[new], *self.encode([words.bytes_of(i).decode() for i in at[new]]))
        where = np.searchsorted(self.known, keys)[which]
        sizes = self.sizes[where]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[pieces(self.place[where], sizes)], ends[words.first]

    def learn(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        at = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, at, keys)
        self.place = np.insert(self.place, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])


def in_a_row(tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after another, and the number of ids of each."""
    sizes = np.array([len(x) for x in tokens], np.int64)
    return np.fromiter((i for x in tokens for i in x), np.int32, int(sizes.sum())), sizes


def encode_together(tokenizer: tokenizers.Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids that a tokenizer gives to words, as in_a_row.

    Words are joined with a separator and told apart by its id. If a word holds the separator
    itself, or the tokenizer has no single id for it, they are encoded one by one.
    """

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    mark = encode([SEPARATOR])[0]
    if len(mark) != 1 or any(SEPARATOR in w for w in words):
        return in_a_row(encode(words))
    joined = [f" {SEPARATOR} ".join([*words[i : i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)]
    ids = np.concatenate([np.array(x, np.int32) for x in encode(joined)])
    marks = np.flatnonzero(ids == mark[0])
    return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
