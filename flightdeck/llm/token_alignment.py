"""How two tokenizers cut the same texts, and which of their tokens go together over a whole corpus.

Both tokenizers cover a text's bytes, so a token of the one is linked with each token of the other
that shares bytes with it. A link counts as much as the number of documents that hold its pair of
ids. A minimal perfect hash function numbers the distinct pairs, so their counts are dense vectors
without keys, which add up in a tree. The texts are then aligned a second time, from their stored ids,
and each block of them looks its pairs up; keys kept in the order of the hash tell pairs from strangers.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import PACKED, find, unpack, with_answers
from .bpe import byte_letters
from .graphs import stored
from .perfect_hash import PerfectHash
from .texts import cuts
from .words import pieces, text_bytes

#: Texts of so many bytes look up their pairs together.
BLOCK_BYTES = 4 << 20
#: Pairs are dealt by their first id into so many vectors, so each stays small at any vocabulary in use.
VECTORS = 64
#: Vectors that are added up in one task.
BRANCHES = 16

#: The split of text before byte-level merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The number of documents with a pair of ids; best if no other pair with its first id has more.
COUNT = np.dtype([("count", "<i8"), ("best", "u1")])
FIRST_ID = np.uint64(32)


@dataclass
class Pieces:
    """The bytes of all tokens of a vocabulary, one after another."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(tokens: list[bytes]) -> Pieces:
        sizes = np.array([len(x) for x in tokens], np.int64)
        return Pieces(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def make_up(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, whether its ids join to exactly its bytes."""
        sizes, texts = self.sizes[ids], np.repeat(np.arange(len(counts)), counts)
        same = np.bincount(texts, sizes, len(counts)).astype(np.int64) == np.diff(offsets)
        kept, lengths = same[texts], np.diff(offsets)
        joined = self.data[pieces(self.starts[ids[kept]], sizes[kept])]
        differs = np.zeros(len(data), bool)
        inside = np.repeat(same, lengths)
        differs[inside] = joined != data[inside]
        before = np.concatenate([[0], np.cumsum(differs)])
        return same & (before[offsets[1:]] == before[offsets[:-1]])


def byte_level(definition: str) -> tuple[Callable[[str], np.ndarray], Pieces]:
    """The encoder of a byte-level BPE definition, and the bytes of its tokens. Special tokens are plain text to it."""
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    parts = json.loads(definition)
    undo = {letter: byte for byte, letter in byte_letters().items()}
    tokens = {i: bytes(undo[c] for c in token) for token, i in parts["model"]["vocab"].items() if all(c in undo for c in token)}
    table = Pieces.of([tokens.get(i, b"") for i in range(tokenizer.get_vocab_size())])

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    merged = [parts["model"]["vocab"].get("".join(x if isinstance(x, list) else x.split(" "))) for x in parts["model"]["merges"]]
    before = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if parts["normalizer"] or before.items() - (parts["pre_tokenizer"] or {}).items() or None in merged or merged != sorted(merged):
        return encode, table
    # Ids rise in the order of the merges, so they serve as ranks for a faster encoder.
    added = {x["id"] for x in parts["added_tokens"]}
    ranked = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={b: i for i, b in tokens.items() if i not in added}, special_tokens={})

    def encode_ranked(text: str) -> np.ndarray:
        try:
            return ranked.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # its split gives up on very long runs of white space
            return encode(text)

    return encode_ranked, table


def sentence_pieces(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], Pieces]:
    """The encoder of a sentencepiece model, and the bytes of its tokens."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    tokens = [bytes([int(x[3:-1], 16)]) if processor.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
    return lambda texts: processor.encode(texts, num_threads=1), Pieces.of(tokens)


@dataclass
class Alignment:
    """Tokens a and b of some texts, the last tokens of their groups, and the links between them.

    a_first, b_first and first say where the tokens and links of each text begin. Link i is between
    tokens link_a[i] and link_b[i]. a_ends and b_ends mark tokens after which both tokenizers cut.
    """

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    first: np.ndarray

    def pairs(self) -> np.ndarray:
        """The ids of each link as one number."""
        return self.a[self.link_a].astype(np.uint64) << FIRST_ID | self.b[self.link_b].astype(np.uint64)


@dataclass
class Tokens:
    """The ids that two tokenizers give to some texts, and how many each text has."""

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray

    def packed(self) -> dict[str, bytes]:
        wide = {name: int(x.max(initial=0)) >> 16 > 0 for name, x in vars(self).items()}
        return {name: zstandard.compress(x.astype("<u4" if wide[name] else "<u2").tobytes() + bytes([wide[name]]), 1) for name, x in vars(self).items()}

    @staticmethod
    def unpacked(row: dict[str, bytes]) -> Tokens:
        plain = [zstandard.decompress(row[name]) for name in ("a", "b", "a_counts", "b_counts")]
        return Tokens(*(np.frombuffer(x[:-1], "<u4" if x[-1] else "<u2").astype(np.int64) for x in plain))

    def align(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
        """Link the tokens, given the number of bytes of each token in the two vocabularies."""
        a_first, b_first = (np.concatenate([[0], np.cumsum(x)]) for x in (self.a_counts, self.b_counts))
        a_stops, b_stops = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        # Between two neighbouring cuts lie the shared bytes of one token of each kind.
        cut = np.zeros((2, int(a_stops[-1]) + 1 if len(self.a) else 1), bool)
        cut[0, a_stops], cut[1, b_stops] = True, True
        stops = np.flatnonzero(cut[0] | cut[1])
        a_cut, b_cut = cut[0, stops], cut[1, stops]
        link_a, link_b = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        ends = np.concatenate([[0], a_stops])[a_first]
        return Alignment(self.a, self.b, a_first, b_first, cut[1, a_stops], cut[0, b_stops], link_a, link_b, np.searchsorted(stops, ends, "right"))


def encoder(definition: str, model: bytes) -> tuple[Callable[[pa.Array], Tokens], np.ndarray, np.ndarray]:
    """A function that encodes texts with both tokenizers, and the bytes of each token in their vocabularies.

    A text that one of them alters has no tokens.
    """
    encode_a, a_pieces = byte_level(definition)
    encode_b, b_pieces = sentence_pieces(model)

    def encode(texts: pa.Array) -> Tokens:
        plain = texts.to_pylist()
        data, offsets = text_bytes(pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)))
        found_a, found_b = [encode_a(f" {x}") for x in plain], encode_b(plain)
        a_counts, b_counts = (np.array([len(x) for x in found], np.int64) for found in (found_a, found_b))
        a, b = (np.concatenate([np.empty(0, np.int64), *(np.array(x, np.int64) for x in found)]) for found in (found_a, found_b))
        sound = (np.diff(offsets) > 1) & a_pieces.make_up(a, a_counts, data, offsets) & b_pieces.make_up(b, b_counts, data, offsets)
        return Tokens(a[np.repeat(sound, a_counts)], b[np.repeat(sound, b_counts)], a_counts * sound, b_counts * sound)

    return encode, a_pieces.sizes, b_pieces.sizes


def distinct_pairs(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids in order, and how many of the texts hold each."""
    keys, which = np.unique(found.pairs(), return_inverse=True)
    texts = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    held = np.unique(texts * len(keys) + which) if len(keys) else which
    return keys, np.bincount(held % max(1, len(keys)), minlength=len(keys))


def joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of several parts, and in how many texts each stands."""
    keys, which = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([x[1] for x in found]), len(keys)).astype(np.int64)


def count_pairs(sent: DataFrame) -> DataFrame:
    """Add up packets of pairs and document numbers (vector, block, keys, facts); answer each with a COUNT for every key."""

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vector, keys in zip(batch["vector"].to_pylist(), batch["keys"]):
                keys = np.frombuffer(keys.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), vector)), pa.array(keys)], ["vector", "key"])

    def hashed(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        function = PerfectHash.of(keys)
        return pa.table({"vector": table["vector"][:1], "hash": [function.to_bytes()], "keys": [keys[np.argsort(function(keys))].tobytes()]})

    def add(packets: pa.Table, hashes: pa.Table) -> pa.Table:
        function, total = PerfectHash.from_bytes(hashes["hash"][0].as_py()), np.zeros(len(hashes["keys"][0].as_py()) // 8, np.int64)
        keys, texts = unpack(packets, np.dtype("<i8"))
        np.add.at(total, function(keys), texts)
        return pa.table({"vector": hashes["vector"], "part": hashes["part"], "counts": [total.tobytes()]})

    def add_up(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in vectors["counts"])
        return pa.table({"vector": vectors["vector"][:1], "part": vectors["part"][:1], "counts": [total.tobytes()]})

    def reply(packets: pa.Table, totals: pa.Table) -> pa.Table:
        function, known, counts = PerfectHash.from_bytes(totals["hash"][0].as_py()), *(np.frombuffer(totals[c][0].as_py(), np.uint64) for c in ("keys", "counts"))
        _, first = np.unique(known >> FIRST_ID, return_inverse=True)
        most = np.zeros(first.max(initial=-1) + 1, np.uint64)
        np.maximum.at(most, first, counts)
        facts = np.zeros(len(known), COUNT)
        facts["count"], facts["best"] = counts, counts == most[first]
        answers = []
        for keys in packets["keys"]:
            keys = np.frombuffer(keys.as_py(), np.uint64)
            at = function(keys)
            if not np.array_equal(known[at], keys):
                raise ValueError("a pair of ids was never counted")
            answers.append(facts[at].tobytes())
        return pa.table({"block": packets["block"], "keys": packets["keys"], "facts": pa.array(answers, pa.binary())})

    hashes = stored(sent.select("vector", "keys").mapInArrow(keys_of, "vector long, key long").distinct().groupBy("vector").applyInArrow(hashed, "vector long, hash binary, keys binary"), "pairs")
    # As many vectors of each kind as weigh no more than the packets that they sum.
    size = F.sum(F.octet_length("keys"))
    parts = max(1, (sent.agg(size).first()[0] or 0) // (hashes.agg(size).first()[0] or 1))
    dealt = sent.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    by_part, by_vector = dealt.groupBy("vector", "part"), hashes.select("*", each).groupBy("vector", "part")
    schema = "vector long, part long, counts binary"
    vectors, left = stored(by_part.cogroup(by_vector).applyInArrow(lambda packets, found: add(packets, found), schema), "vectors"), parts
    while left > 1:
        left = -(-left // BRANCHES)
        vectors = vectors.withColumn("part", F.floor(F.col("part") / BRANCHES)).groupBy("vector", "part").applyInArrow(add_up, schema)
    totals = hashes.join(vectors.drop("part"), "vector").select("*", each)
    return by_part.cogroup(totals.groupBy("vector", "part")).applyInArrow(reply, PACKED)


def align_tokens(
    docs: DataFrame,
    byte_file: str | None = None,
    piece_file: str | None = None,
    describe: Callable[[Alignment, np.ndarray], dict] | None = None,
    columns: str = "a array<int>, b array<int>, link_a array<int>, link_b array<int>, counts array<long>",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text with both tokenizers and count its links over all texts.

    The first is a byte-level BPE definition and gets the text after a space, the second a
    sentencepiece model, which puts the space there itself. Returns the id and, for each text, the ids a
    and b, the places of linked tokens in them, and for each link the number of texts with its pair
    of ids. describe(alignment, COUNT of each link) makes other columns instead. A text has no
    tokens if it is null or empty, or if the tokens of either don't join to its bytes, as where
    one normalises it. Repeated rows each count.
    """
    context, folder = docs.sparkSession.sparkContext, os.environ.get("TOKENIZER_DIR", "")
    with open(byte_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf8") as f, open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        files = context.broadcast((f.read(), g.read()))
    describe = describe or links_and_counts
    _, a_sizes, b_sizes = encoder(*files.value)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each slice of texts, and after the slices of a block one with its distinct pairs."""
        run, block = encoder(*files.value)[0], TaskContext.get().partitionId() << 32
        held, size = [], 0

        def row(**values: object) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": block, **values}], schema)

        schema = None
        for batch in batches:
            schema = pa.schema([("block", pa.int64()), ("id", pa.list_(batch["id"].type)), *[(c, pa.binary()) for c in ("a", "b", "a_counts", "b_counts", "keys", "facts")]])
            for begin, end in cuts(batch["text"]):
                part = batch.slice(begin, end - begin)
                tokens = run(part["text"])
                yield row(id=part["id"].to_pylist(), **tokens.packed())
                held.append(distinct_pairs(tokens.align(a_sizes, b_sizes)))
                size += part["text"].nbytes
                if size >= BLOCK_BYTES:
                    yield row(**{name: x.tobytes() for name, x in zip(("keys", "facts"), joined(held))})
                    held, size, block = [], 0, block + 1
        if held:
            yield row(**{name: x.tobytes() for name, x in zip(("keys", "facts"), joined(held))})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, texts in zip(*(batch[c].to_pylist() for c in ("block", "keys", "facts"))):
                keys, texts = np.frombuffer(keys, np.uint64), np.frombuffer(texts, np.int64)
                vector = (keys >> FIRST_ID) % np.uint64(VECTORS)
                some = np.unique(vector)
                packets = [[x[vector == v].tobytes() for v in some] for x in (keys, texts)]
                yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int64)), pa.array(np.full(len(some), block)), *(pa.array(x, pa.binary()) for x in packets)], ["vector", "block", "keys", "facts"])

    def use(table: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        found = []
        for row in table.to_pylist():
            alignment = Tokens.unpacked(row).align(a_sizes, b_sizes)
            pairs = alignment.pairs()
            described = describe(alignment, known[1][find(known[0], pairs)[0]] if len(pairs) else np.zeros(0, COUNT))
            found.append(pa.table({"id": pa.array(row["id"], table.schema.field("id").type.value_type)} | described))
        return pa.concat_tables(found)

    encoded = stored(rows.mapInArrow(encode, f"block long, id array<{kind}>, a binary, b binary, a_counts binary, b_counts binary, keys binary, facts binary"), "encoded")
    sent = stored(encoded.where("keys is not null").select("block", "keys", "facts").mapInArrow(deal, f"vector long, {PACKED}"), "packets")
    slices = encoded.where("keys is null").drop("keys", "facts")
    return with_answers(slices, count_pairs(sent), COUNT, use, f"id {kind}, {columns}").withColumnRenamed("id", id_col)


def links_and_counts(found: Alignment, counts: np.ndarray) -> dict[str, pa.Array]:
    def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))

    links = np.diff(found.first)
    places = {"link_a": found.link_a - np.repeat(found.a_first[:-1], links), "link_b": found.link_b - np.repeat(found.b_first[:-1], links)}
    ids = {"a": lists(found.a, found.a_first, pa.int32()), "b": lists(found.b, found.b_first, pa.int32())}
    return ids | {name: lists(x, found.first, pa.int32()) for name, x in places.items()} | {"counts": lists(counts["count"], found.first, pa.int64())}


def written_groups(found: Alignment) -> list[str]:
    """For each text, the SHA-256 digest of its groups written as a1,a2|b1;a3|b2,b3; empty without tokens."""
    numbers = np.arange(max(found.a.max(initial=0), found.b.max(initial=0)) + 1)
    letters = np.array([f"{i},".encode() for i in numbers])
    letters = letters.view(np.uint8).reshape(len(numbers), -1)
    digits = (letters > 0).sum(1)
    a_groups, b_groups = np.flatnonzero(found.a_ends) + 1, np.flatnonzero(found.b_ends) + 1
    a_group, b_group = np.cumsum(found.a_ends) - found.a_ends, np.cumsum(found.b_ends) - found.b_ends
    a_at = np.arange(len(found.a)) + np.concatenate([[0], b_groups])[a_group]
    b_at = np.arange(len(found.b)) + a_groups[b_group]
    ids, last = np.empty(len(a_at) + len(b_at), np.int64), np.zeros(len(a_at) + len(b_at), np.uint8)
    ids[a_at], ids[b_at] = found.a, found.b
    last[a_at[found.a_ends]], last[b_at[found.b_ends]] = ord("|"), ord(";")
    text, size = letters[ids], digits[ids]
    some = np.flatnonzero(last)
    text[some, size[some] - 1] = last[some]
    ends = np.concatenate([[0], np.cumsum(size)])[found.a_first + found.b_first]
    data = memoryview(text[text > 0])
    return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:])]


def alignment_digests(spark: SparkSession, tables_dir: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the two tokenizers cut each document, as counts and a digest of the groups of tokens they agree on."""

    def describe(found: Alignment, counts: np.ndarray) -> dict:
        def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
            before = np.concatenate([[0], np.cumsum(values.astype(np.int64))])
            return before[first[1:]] - before[first[:-1]]

        return {
            "n_a": np.diff(found.a_first), "n_b": np.diff(found.b_first), "n_groups": per_text(found.a_ends, found.a_first), "n_links": np.diff(found.first),
            "n_best": per_text(counts["best"], found.first), "count_sum": per_text(counts["count"], found.first), "groups_sha256": written_groups(found),
        }

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    columns = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return align_tokens(docs, byte_file, piece_file, describe, columns)
