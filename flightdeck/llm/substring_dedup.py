"""Removal of passages that an earlier document already holds (relative Lempel-Ziv parsing).

Every block of documents is a reference block: it indexes the windows of its texts, each with
its first place (document and word). Each document is then factored against the index of all
blocks. A factor is a run of its words that stands, word for word, at one place of an earlier
document; the parse takes it as far as that place goes on. Only factors of at least a window
count. Windows across the boundary of two factors are looked up like all others, so no repeat
is lost where the parse changes from one place to the next.

Windows are first sifted by anchors: the least hash among the five-word runs of a window. Equal
windows have equal anchors, so only windows whose anchor is in several documents are indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import ask, distinct, find, in_blocks, with_answers
from .texts import give_back_memory
from .words import Words, pieces, split_words, window_hashes, windows_in_texts, word_hashes

WINDOW = 13
ANCHOR = 5

#: The first place of a window: document and word; many: several documents of the block hold it.
PLACE = np.dtype([("id", "<i8"), ("word", "<i4"), ("many", "u1")])
NO_ID = np.iinfo(np.int64).max


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word that a window shared with a document of a smaller id covers.

    Returns a row for each input row: id, kept (the text without those words; white space
    between kept words stays), n_words, n_removed, factors (word, length, from_id, from_word:
    the copied runs and where they stand first) and others (a struct of the remaining input
    columns, absent without any).

    Texts that are null or shorter than a window keep all their words; a null text gives an
    empty kept. A null id counts as larger than all others. Rows with equal ids do not affect
    each other. Windows are judged on the input, not on what is left of it.
    """
    rest = [c for c in docs.columns if c not in (id_col, text_col)]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *([F.struct(*rest).alias("others")] if rest else []))
    blocks, ranges = in_blocks(rows, F.octet_length("text"), "id", "text")

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table, ids, words = read(table)
        at, _, mins = windows_of(words, window)
        owner = ids[words.text_of()[at]]
        new = np.ones(len(at), bool)
        new[1:] = (mins[1:] != mins[:-1]) | (owner[1:] != owner[:-1])
        keys, _, many = distinct(mins[new], owner[new])
        return keys, many.astype(np.uint8)

    def in_several(many: np.ndarray, starts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        several = np.add.reduceat(many + 1, starts, dtype=np.int64) > 1 if len(many) else many
        return np.ones(len(many), np.uint8), several[number].astype(bool)

    def places(table: pa.Table, shared: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        table, ids, words = read(table)
        at, hashes, mins = windows_of(words, window)
        some = find(shared[0], mins)[1]
        at, hashes = at[some], hashes[some]
        text = words.text_of()[at]
        keys, first, many = distinct(hashes, ids[text])
        out = np.empty(len(keys), PLACE)
        out["id"], out["word"], out["many"] = ids[text[first]], (at - words.first[text])[first], many
        return keys, out

    def earliest(place: np.ndarray, starts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(place):
            return place, np.empty(0, bool)
        best = starts[number]
        low = np.minimum.reduceat(place["id"], starts)
        is_low = np.flatnonzero(place["id"] == low[number])
        best = np.empty(len(starts), np.int64)
        best[number[is_low][::-1]] = is_low[::-1]
        return place[best[number]], (place["id"] > low[number]) | (place["many"] > 0)

    def cut(table: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        table, ids, words = read(table)
        at, hashes, _ = windows_of(words, window)
        where, found = find(known[0], hashes)
        text = words.text_of()[at]
        found[found] = known[1]["id"][where[found]] < ids[text[found]]
        return factored(table, words, at[found], text[found], known[1][where[found]], window)

    def cut_and_clear(table: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        out = cut(table, known)
        give_back_memory()
        return out

    flag = np.dtype("u1")
    shared = ask(blocks, anchors, in_several, ranges, flag)
    first = ask(blocks, places, earliest, ranges, PLACE, known=(shared, flag))
    others = f", others {rows.schema['others'].dataType.simpleString()}" if rest else ""
    out = with_answers(blocks, first, PLACE, cut_and_clear, f"id long, kept string, n_words long, n_removed long, factors array<struct<word: int, length: int, from_id: long, from_word: int>>{others}")
    return out.withColumnRenamed("id", id_col)


def read(table: pa.Table) -> tuple[pa.Table, np.ndarray, Words]:
    """The rows of a block by ascending id, their ids and words."""
    ids = table["id"].fill_null(NO_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    table = table.take(order)
    return table, ids[order], split_words(table["text"])


def windows_of(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of each window."""
    hashes = word_hashes(words)
    at = windows_in_texts(words.first, window)
    if not len(at):
        return at, np.empty(0, np.uint64), np.empty(0, np.uint64)
    anchor = min(ANCHOR, window)
    least = window_hashes(hashes, anchor, seed=2)
    done, span = 1, window - anchor + 1
    while done < span:  # least of ever longer runs of anchors
        step = min(done, span - done)
        least = np.minimum(least[: len(least) - step], least[step:])
        done += step
    return at, window_hashes(hashes, window)[at], least[at]


def factored(table: pa.Table, words: Words, at: np.ndarray, text: np.ndarray, place: np.ndarray, window: int) -> pa.Table:
    """Turn the repeated windows (ascending) of a block into factors, and cut their words."""
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]) | (place["id"][1:] != place["id"][:-1]) | (place["word"][1:] != place["word"][:-1] + 1)
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(at))) + window - 1
    factors = pa.StructArray.from_arrays(
        [pa.array((at - words.first[text])[starts], pa.int32()), pa.array(lengths, pa.int32()), pa.array(place["id"][starts]), pa.array(place["word"][starts])],
        ["word", "length", "from_id", "from_word"],
    )
    in_text = np.searchsorted(text[starts], np.arange(table.num_rows + 1))

    gone = np.zeros(len(words.starts) + 1, bool)
    gone[pieces(at[starts], lengths)] = True
    removed = np.add.reduceat(np.append(gone[:-1], False).astype(np.int64), words.first[:-1]) if table.num_rows else np.empty(0, np.int64)
    removed = np.where(words.counts > 0, removed, 0)
    kept = table["text"].to_pylist()
    for i in np.flatnonzero(removed):
        a, b = words.first[i], words.first[i + 1]
        turns = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8))) + a  # kept runs begin and end
        kept[i] = b"".join(words.data[words.starts[x] : words.starts[y] if y < b else words.ends[b - 1]].tobytes() for x, y in zip(turns[::2], turns[1::2])).decode()
    columns = {"id": table["id"], "kept": pa.array(kept, pa.string()), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
    columns["factors"] = pa.ListArray.from_arrays(pa.array(in_text, pa.int32()), factors)
    return pa.table(columns | ({"others": table["others"]} if "others" in table.column_names else {}))


def repeats_removed(spark, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.regexp_replace("kept", r"[ \t\n\x0B\f\r]+", " ")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.encode(F.trim(words), "UTF-8"), 256).alias("kept_sha256"))
