"""Near-duplicate documents: a similarity join on word shingles by T-occurrence search.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. The join is exact, up to equal 64-bit hashes of different shingles:

1. Documents whose shingles are hardly found elsewhere can't have a partner. A part of all
   shingles (those with small hashes) is counted over the corpus to sift them out.
2. Equal sets become one class. The shingles of the remaining classes are counted in full. Of
   two linked sets, each holds one of the other's rarest shingles; chains of such ties make
   clusters outside which no set has a partner.
3. Within a cluster, inverted lists give each set's partners: short lists are merged and
   counted, the longest are only probed for sets that could still reach the needed overlap.
   Every link is found in one task, so links can be counted as well as followed.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import ask, distinct, find, in_blocks, with_answers
from .graphs import components, stored
from .words import split_words, window_hashes, word_hashes

SHINGLE = 5
#: Least similarity in percent.
PERCENT = 75
#: Share of all shingle hashes that step 1 counts.
SIFTED = 0.4
#: Bytes of sets that one task of step 3 joins with each other.
CLUSTER_BYTES = 16 << 20

COUNT = np.dtype("<u4")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_shingles, component_id (the smallest id reachable over links) and n_links.

    n_links is the number of other rows that a row is linked with, its exact copies among them.

    Words are split at ASCII white space after lower-casing A-Z. A text of one to four words is
    one shingle. A text without words, or null, has none and is linked with nothing, not even
    its like. Rows with equal ids count as one document each but share the smallest component;
    a null id has the component of the rows with the same set. A set found only under null ids is
    linked with its like alone, and its component is null.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sets = stored(sift(rows), "shingles")

    classes = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    chosen = sets.where("tokens is not null").groupBy("digest").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "tokens"))).alias("first"), F.count("*").alias("copies"))
    chosen = stored(chosen.where("first is not null").select("first.*", "copies"), "classes")
    ties = rare_ties(chosen)
    clusters = components(ties).withColumnRenamed("node", "id").withColumnRenamed("component", "cluster")
    found = stored(join_clusters(chosen.join(clusters, "id")), "links")
    linked = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))

    groups = classes.join(linked, F.col("class_id") == F.col("node"), "left").join(links, "class_id", "left")
    groups = groups.select("digest", F.coalesce("component", "class_id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = sets.select("id", "n", "digest").join(groups, "digest", "left")
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def needed(n: np.ndarray | int) -> np.ndarray | int:
    """The least overlap of a set of n with any set it is linked to."""
    return -(-n * PERCENT // 100)


def shingle_sets(table: pa.Table) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = split_words(table["text"], lower=True)
    hashes = word_hashes(words)
    shingles = window_hashes(hashes, SHINGLE)
    out = []
    for a, b in pairwise(words.first.tolist()):
        whole = shingles[a : b - SHINGLE + 1] if b - a >= SHINGLE else window_hashes(hashes[a:b], b - a, seed=b - a + 1) if b > a else shingles[:0]
        out.append(np.unique(whole))
    return out


def count_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct members of all sets, and the number of sets that hold each."""
    return np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)


def shared_by(counts: np.ndarray, starts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of sets over all blocks, told only of keys in several."""
    total = np.add.reduceat(counts, starts, dtype=np.uint64)[number] if len(counts) else counts
    return total.astype(COUNT), total > 1


def sift(rows: DataFrame) -> DataFrame:
    """Add to each id the size n and digest of its set, and its tokens if it may have a partner."""
    limit = np.uint64(int(SIFTED * 2**64))
    blocks, ranges = in_blocks(rows, F.octet_length("text"), "id", "text")

    def publish(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = count_keys([s[: np.searchsorted(s, limit)] for s in shingle_sets(table)])
        return keys, counts.astype(COUNT)

    def use(table: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        sets = shingle_sets(table)
        tokens = []
        for s in sets:
            part = s[: np.searchsorted(s, limit)]
            alone = len(part) - int(find(known[0], part)[1].sum())
            tokens.append(s.tobytes() if len(s) and alone <= len(s) - needed(len(s)) else None)
        return pa.table({
            "id": table["id"],
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "tokens": pa.array(tokens, pa.binary()),
        })

    counts = ask(blocks, publish, shared_by, ranges, COUNT)
    return with_answers(blocks, counts, COUNT, use, "id long, n long, digest binary, tokens binary")


def rare_ties(chosen: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets with a rare shingle in common.

    A set of n has at most n - needed(n) members that a partner lacks, so one more than that
    many of its rarest members include a common one. The order (count, hash) is the same for
    all sets.
    """
    blocks, ranges = in_blocks(chosen, F.octet_length("tokens"), "id")

    def publish(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = count_keys([np.frombuffer(x.as_py(), np.uint64) for x in table["tokens"]])
        return keys, counts.astype(COUNT)

    def use(table: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        tokens, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for i, packed in zip(table["id"].to_pylist(), table["tokens"]):
            s = np.frombuffer(packed.as_py(), np.uint64)
            at, found = find(known[0], s)
            rare = len(s) - needed(len(s)) + 1 - int((~found).sum())
            if rare > 0:
                s, counts = s[found], known[1][at[found]]
                tokens.append(s[np.lexsort((s, counts))[:rare]])
                owners.append(np.full(len(tokens[-1]), i))
        return pa.table({"token": np.concatenate(tokens).view(np.int64), "id": np.concatenate(owners)})

    held = with_answers(blocks, ask(blocks, publish, shared_by, ranges, COUNT), COUNT, use, "token long, id long")
    held = stored(held, "rare")
    first = held.groupBy("token").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b <> last")
    return held.join(first, "token").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def join_clusters(members: DataFrame) -> DataFrame:
    """Link the sets of each cluster (id, tokens, copies, cluster).

    Returns rows (a, b, links): b is a set that a is connected with, or a itself, and links counts
    the copies of a's partners. A set's links are the sum over its rows. A cluster that outgrows
    CLUSTER_BYTES is dealt into parts, and each pair of parts is joined.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("tokens")) / CLUSTER_BYTES).cast("int").alias("parts"))
    dealt = members.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part")))
    pairs = dealt.withColumn("other", F.explode(others))
    # A part meets several others; its own sets are compared with each other beside the next part.
    inner = F.col("other") == (F.col("part") + 1) % F.col("parts")
    # One struct as the key: with cluster as a column of its own, Spark would leave all its parts in one task.
    pairs = pairs.select(F.struct("cluster", F.least("part", "other"), F.greatest("part", "other")).alias("pair"), "id", "tokens", "copies", "part", inner.alias("inner"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["tokens"].to_pylist()]
        root, links = link(sets, table["copies"].to_numpy(), table["part"].to_numpy(), table["inner"].to_numpy())
        return pa.table({"a": ids, "b": ids[root], "links": links})

    return pairs.groupBy("pair").applyInArrow(run, "a long, b long, links long")


def link(sets: list[np.ndarray], copies: np.ndarray, part: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first one it is connected with over links, and the copies of its partners.

    Sets of one part are compared with each other only where inner holds.
    """
    by_size = np.array(sorted(range(len(sets)), key=lambda i: len(sets[i])))
    copies, part, inner = copies[by_size], part[by_size], inner[by_size]
    sizes = np.array([len(sets[i]) for i in by_size])
    _, lists = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(lists, kind="stable")
    postings = owner[order]  # inverted lists one after another, each in order of size
    begins = np.concatenate([[0], np.cumsum(np.bincount(lists))])
    members = np.split(lists, np.cumsum(sizes)[:-1])
    root = np.arange(len(sets))
    links = np.zeros(len(sets), np.int64)

    for x in range(1, len(sets)):
        need = needed(int(sizes[x]))
        earlier = [postings[begins[t] : begins[t + 1]] for t in members[x]]
        earlier = sorted((p[: np.searchsorted(p, x)] for p in earlier), key=len)
        long = min(need - 1, int(need / (0.05 * np.log2(len(earlier[-1]) + 2) + 1)))
        short, long = earlier[: len(earlier) - long], earlier[len(earlier) - long :]
        near, overlap = merge(np.concatenate(short), x)
        some = (overlap >= need - len(long)) & (inner[x] | (part[near] != part[x]))
        near, overlap = near[some], overlap[some]
        for left, postings_of in zip(range(len(long), 0, -1), long):
            if not len(near):
                break
            at = np.minimum(np.searchsorted(postings_of, near), max(len(postings_of) - 1, 0))
            overlap = overlap + (postings_of[at] == near if len(postings_of) else 0)
            some = overlap + left - 1 >= need
            near, overlap = near[some], overlap[some]
        linked = near[100 * overlap >= PERCENT * (sizes[x] + sizes[near] - overlap)]
        if len(linked):
            links[x] += copies[linked].sum()
            links[linked] += copies[x]
            joined = np.unique(np.append(root[linked], root[x]))
            if len(joined) > 1:
                root[np.isin(root[: x + 1], joined).nonzero()[0]] = joined[0]
    out, counted = np.empty(len(sets), np.int64), np.empty(len(sets), np.int64)
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, root, by_size)
    out[by_size], counted[by_size] = first[root], links
    return out, counted


def merge(postings: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers (below n) in joined lists, in order, and how many lists hold each."""
    if 8 * len(postings) < n:
        return np.unique(postings, return_counts=True)
    counts = np.bincount(postings, minlength=n)
    found = np.flatnonzero(counts)
    return found, counts[found]


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by near-duplicate links."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
