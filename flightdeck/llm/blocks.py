"""Corpus-wide facts about many small keys, asked and answered in blocks of documents.

Finding out which words, shingles or passages of a text also occur elsewhere needs every key
of the corpus to meet its equals. As single rows these keys would outweigh the texts several
times. Here documents are dealt into blocks of a bounded size; each block publishes each of
its keys once, packed in sorted arrays by key range, and gets an answer for its keys back.
A key that a third of all documents hold is one entry for each block, never one group of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text (or packed sets) in a block, on average.
BLOCK_BYTES = 8 << 20
#: Bytes of text whose keys one range of keys holds, on average.
RANGE_BYTES = 32 << 20

#: Keys in order and a value for each.
Facts = tuple[np.ndarray, np.ndarray]
PACKED = "block long, keys binary, facts binary"


def in_blocks(rows: DataFrame, size: Column, *by: str) -> tuple[DataFrame, int]:
    """Deal rows evenly into blocks (column block); also return the number of key ranges that fit."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    block = F.pmod(F.xxhash64(*by), F.lit(total // BLOCK_BYTES + 1))
    return rows.withColumn("block", block), total // RANGE_BYTES + 1


def ask(
    blocks: DataFrame,
    publish: Callable[..., Facts],
    answer: Callable[[np.ndarray, np.ndarray, np.ndarray], Facts],
    ranges: int,
    kind: np.dtype,
    known: tuple[DataFrame, np.dtype] | None = None,
) -> DataFrame:
    """Let each block publish keys and facts; return what is known of them over all blocks.

    publish(rows of a block) gives sorted distinct keys (unsigned, 64 bits) and facts of type
    kind. With known, the answers to an earlier question and their type, publish gets the
    keys and answers of its block as well. answer(facts, starts, numbers) sees the facts of
    all blocks in key order, where each key begins, and the number of each fact's key; it
    gives an answer to each fact and says which of them to send back.
    """

    earlier_answers, earlier_kind = known or (None, None)

    def pack(table: pa.Table) -> pa.Table:
        return packed(table, *publish(table))

    def pack_knowing(table: pa.Table, earlier: pa.Table) -> pa.Table:
        return packed(table, *publish(table, in_order(earlier, earlier_kind)))

    def packed(table: pa.Table, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
        cuts = np.append(np.searchsorted(keys >> np.uint64(32), range_starts(ranges)), len(keys))
        some = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "key_range": pa.array(some, pa.int64()),
            "block": pa.array([table["block"][0].as_py() for _ in some], pa.int64()),
            "keys": pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in some], pa.binary()),
            "facts": pa.array([facts[cuts[i] : cuts[i + 1]].tobytes() for i in some], pa.binary()),
        })

    def reply(table: pa.Table) -> pa.Table:
        keys, facts = unpack(table, kind)
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        found, wanted = answer(facts[order], np.flatnonzero(new), np.cumsum(new) - 1)
        answers, send = np.empty(len(keys), found.dtype), np.empty(len(keys), bool)
        answers[order], send[order] = found, wanted
        stops = np.cumsum([len(x.as_py()) // 8 for x in table["keys"]])
        parts = [(slice(a, b), send[a:b]) for a, b in zip([0, *stops[:-1]], stops)]
        return pa.table({
            "block": table["block"],
            "keys": pa.array([keys[at][some].tobytes() for at, some in parts], pa.binary()),
            "facts": pa.array([answers[at][some].tobytes() for at, some in parts], pa.binary()),
        })

    schema = f"key_range long, {PACKED}"
    by_block = blocks.groupBy("block")
    sent = by_block.cogroup(earlier_answers.groupBy("block")).applyInArrow(pack_knowing, schema) if earlier_answers else by_block.applyInArrow(pack, schema)
    return sent.groupBy("key_range").applyInArrow(reply, PACKED)


def with_answers(blocks: DataFrame, answers: DataFrame, kind: np.dtype, use: Callable[[pa.Table, Facts], pa.Table], schema: str) -> DataFrame:
    """Call use(rows of a block, its answered keys in order and the answers) for each block."""

    def meet(rows: pa.Table, packed: pa.Table) -> pa.Table:
        return use(rows, in_order(packed, kind))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(meet, schema)


def range_starts(ranges: int) -> np.ndarray:
    """The smallest upper half of a key in each of so many even ranges."""
    return np.array([(i << 32) // ranges for i in range(ranges)], np.uint64)


def unpack(table: pa.Table, kind: np.dtype) -> Facts:
    """All keys and facts of packed rows, one row after another."""
    return np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64), np.frombuffer(b"".join(table["facts"].to_pylist()), kind)


def in_order(table: pa.Table, kind: np.dtype) -> Facts:
    keys, facts = unpack(table, kind)
    order = np.argsort(keys)
    return keys[order], facts[order]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among sorted keys, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def distinct(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place of each one's first entry, and whether several owners have it.

    Owners must ascend.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(keys))[: len(starts)] - 1
    return ordered[starts], order[starts], owners[order[starts]] != owners[order[last]]
