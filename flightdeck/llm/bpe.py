"""Byte-pair encoding of words without replaying merges, and decoding from an offset table.

Byte-pair encoding cuts a word into the same tokens however they are found. This encoder takes
the longest token at each place (all tokens are found in one pass of an Aho-Corasick automaton)
and steps back to a shorter one, or to the token before, wherever two neighbours are a pair that
the merge rules would never leave side by side. Which pairs are left so is kept in a table that
fills as pairs are met. A place from which the word can't be finished is never tried again, so
the time grows in proportion to the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from .encode import WordEncoder, in_a_row
from .texts import per_text
from .words import pieces

WORD_END = "</w>"
NEVER = 1 << 60
BEYOND_LATIN = "\u0250"
#: White space as the tokenizer's patterns see it: Python's own set also has four separators.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class WordBpe:
    """A word-level BPE tokenizer read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model.get("end_of_word_suffix") != WORD_END or spec["pre_tokenizer"]["pretokenizers"][0]["behavior"] != "Removed":
            raise ValueError("only BPE vocabularies with word ends that drop white space are supported")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(pattern.replace(r"\s", WHITE)).findall
        self.rules = tokenizers.Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}))
        self.bytes = byte_letters()
        self.read_merges(model)
        self.kept: dict[str, list[int]] = {}

    def read_merges(self, model: dict) -> None:
        """Tokens as strings of one letter a byte; a word's last letter is shifted out of the way."""
        vocab = model["vocab"]
        letters = {}
        for letter in self.bytes.values():
            letters[letter] = letter
            letters[letter + WORD_END] = self.last(letter)
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves = {vocab[t]: (None, None, -1) for t in letters if t in vocab}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            letters[left + right] = letters[left] + letters[right]
            self.ranks[vocab[left], vocab[right]] = rank
            self.halves.setdefault(vocab[left + right], (vocab[left], vocab[right], rank))
        tokens = {letters[t]: i for t, i in vocab.items() if t in letters}
        self.length = {i: len(t) for t, i in tokens.items()}
        self.shorter = {i: next((tokens[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in tokens), None) for t, i in tokens.items()}
        self.automaton = ahocorasick.Automaton()
        for t, i in tokens.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.side_by_side: dict[tuple[int, int], bool] = {}

    @staticmethod
    def last(letter: str) -> str:
        return chr(ord(letter) + 0x10000)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merge rules leave these two tokens next to each other.

        Looks back from the finished tokens to the single bytes. At each moment one part of the
        left token touched one part of the right one; had a rule for them come before the rule
        that took either of them up, they would have merged across the boundary.
        """
        known = self.side_by_side.get((left, right))
        if known is None:
            known, x, y, x_taken, y_taken = True, left, right, NEVER, NEVER
            while True:
                rank = self.ranks.get((x, y), NEVER)
                if rank < x_taken and (rank <= y_taken and rank != NEVER):
                    known = False
                    break
                x_made, y_made = self.halves[x][2], self.halves[y][2]
                if x_made < 0 and y_made < 0:
                    break
                if x_made > y_made:
                    x, x_taken = self.halves[x][1], x_made
                else:
                    y, y_taken = self.halves[y][0], y_made
            self.side_by_side[left, right] = known
        return known

    def encode_letters(self, word: str) -> list[int]:
        """Tokens of one word, given as a string of one letter a byte with its last letter shifted."""
        longest: list[int | None] = [None] * len(word)
        for end, token in self.automaton.iter(word):
            at = end + 1 - self.length[token]
            if longest[at] is None or self.length[token] > self.length[longest[at]]:
                longest[at] = token
        dead = bytearray(len(word) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None and (dead[at + self.length[token]] or out and not self.stay_apart(out[-1], token)):
                token = self.shorter[token]
            if token is not None:
                out.append(token)
                at += self.length[token]
                token = longest[at] if at < len(word) else None
            else:
                dead[at] = 1
                token = out.pop()
                at -= self.length[token]
                token = self.shorter[token]
        return out

    def encode_plain(self, text: str) -> list[int]:
        """Tokens of text without special tokens: normalised, cut into parts, each part encoded.

        Letters and numbers beyond Latin differ between versions of Unicode, so there the
        tokenizer's own rules are asked what they are.
        """
        if text and max(text) >= BEYOND_LATIN:
            parts = [x for x, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]
            return [i for part in parts for i in self.encode_letters(part[:-1] + self.last(part[-1]))]
        out: list[int] = []
        for part in self.parts(unicodedata.normalize("NFC", text).lower()):
            ids = self.kept.get(part)
            if ids is None:
                letters = [self.bytes[b] for b in part.encode()]
                letters[-1] = self.last(letters[-1])
                ids = self.kept[part] = self.encode_letters("".join(letters))
            out += ids
        return out

    def encode(self, text: str) -> list[int]:
        if not self.split_special or "<" not in text:
            return self.encode_plain(text)
        out: list[int] = []
        for part in self.split_special.split(text):
            out += [self.special[part]] if part in self.special else self.encode_plain(part)
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.kept) > 500_000:
            self.kept.clear()
        return in_a_row([self.encode(x) for x in words])


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where it has one, else from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class Decoder:
    """Decode ids by gathering each token's bytes from one array through its offsets."""

    def __init__(self, names: dict[int, str]):
        tokens = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of ids[first[i]:first[i+1]]: token strings with a space between them."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[first]
        data = self.bytes[pieces(self.starts[ids], self.sizes[ids])]
        return pa.array([data[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])], pa.string())


def codec(definition: str) -> Callable[[pa.Array], dict[str, pa.Array]]:
    """A function from texts to their ids and the texts that the ids decode to."""
    bpe = WordBpe(definition)
    encode, decode = WordEncoder(bpe.encode_words), Decoder(bpe.names)

    def run(texts: pa.Array) -> dict[str, pa.Array]:
        ids, first = encode(texts)
        return {"ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())), "decoded": decode(ids, first)}

    return run


#: Texts of so many bytes are encoded at once; ids and decoded texts take several times their size.
SLICE_BYTES = 512 << 10


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns row (a struct of the input columns, or those in keep), ids (array<int>) and decoded.
    A null or empty text has no ids and decodes to an empty text. Special tokens written out in
    a text become their own ids, as the tokenizer defines them. Without a file, the word-level
    vocabulary in the folder TOKENIZER_DIR is used.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    return per_text(docs, text_col, lambda: codec(definition.value), "ids array<int>, decoded string", keep, SLICE_BYTES)


def read_definition(tokenizer_file: str | None) -> str:
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf8") as f:
        return f.read()


def ids_and_text_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids (four bytes each, lowest first) and of the text they decode to."""
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))

    def start() -> Callable[[pa.Array], dict[str, list]]:
        run = codec(definition.value)

        def digests(texts: pa.Array) -> dict[str, list]:
            found = run(texts)
            ids, ends = found["ids"].values.to_numpy().astype("<u4"), found["ids"].offsets.to_numpy()
            return {
                "n_tokens": np.diff(ends).astype(np.int64),
                "ids_sha256": [hashlib.sha256(ids[a:b].tobytes()).hexdigest() for a, b in pairwise(ends)],
                "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in found["decoded"].to_pylist()],
            }

        return digests

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = per_text(docs, "text", start, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=["doc_id"])
    return found.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
