"""Prefix tries of conversations, built by halving their length again and again.

Conversations that begin alike share the nodes of those turns. A trie of depth 2d is cut at depth d:
the first halves make up the upper trie; each cut prefix gets a name, and the second halves that
follow the same name make up one trie of the lower forest. All parts are cut again at once until
single turns are left, and what the lower parts count is then grafted on to the parts above them.
So a conversation of a thousand turns takes ten rounds, over ever fewer rows, and is never held
in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graphs import stored
from .lookup import look_up
from .turns import numbered

PLACE = ["conv_id", "at"]
#: Conversation ids are joined to texts in ranges of so many before they are digested.
RANGE = 4096


def halved(rows: DataFrame, joined: Callable[[Column, Column], Column], start: Column, handed_down: Callable[[Column, Column, Column], tuple[Column, Column]]) -> DataFrame:
    """Tell each row (conv_id, at, value and others) what its place in its conversation implies (given).

    On the way up, joined makes the value of a part from those of its halves; the second may be null.
    The whole is given start. On the way down, handed_down says what the halves are given, from what
    their part was given and the values of the halves.
    """
    rounds, parts, last = [], rows.select(*PLACE, "value"), rows.agg(F.max("at")).first()[0] or 0
    while last:
        first, second = (parts.where(F.col("at") % 2 == i).select("conv_id", F.shiftright("at", 1).alias("at"), F.col("value").alias(f"half{i}")) for i in (0, 1))
        rounds.append(stored(first.join(second, PLACE, "left").withColumn("value", joined(F.col("half0"), F.col("half1"))), "halves"))
        parts, last = rounds[-1].select(*PLACE, "value"), last >> 1
    given = parts.select(*PLACE, start.alias("given"))
    for both in reversed(rounds):
        halves = [F.struct((F.col("at") * 2 + i).alias("at"), x.alias("given")) for i, x in enumerate(handed_down(F.col("given"), F.col("half0"), F.col("half1")))]
        given = both.join(given, PLACE).select("conv_id", F.explode(F.array(*halves)).alias("half")).select("conv_id", "half.*")
    return rows.join(given, PLACE)


def pair(x: Column, y: Column, names: tuple[str, str]) -> Column:
    return F.struct(x.cast("long").alias(names[0]), y.cast("long").alias(names[1]))


def both_names(a: Column, b: Column) -> Column:
    """The name of turns that follow each other: 120 bits, the exclusive or of those of each turn at its place."""
    return pair(a["x"].bitwiseXOR(b["x"]), a["y"].bitwiseXOR(b["y"]), ("x", "y"))


def both_totals(a: Column, b: Column) -> Column:
    return pair(a["leaves"] + F.coalesce(b["leaves"], F.lit(0)), a["saved"] + F.coalesce(b["saved"], F.lit(0)), ("leaves", "saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the trie of all conversations (conv_id, turn, role, text); return its nodes and where each conversation ends.

    A node stands for the turns with which its members begin; the root has none, and everyone is its
    member. Nodes: name, conv_id (the smallest member), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (childless nodes from here down, itself included) and
    saved, the characters of text that the trie from here down stores once instead of in each
    member. Ends: name, conv_id. Rows go by turn, null first, then by role and text. A null role or text
    is empty; rows without a conv_id are left out.
    conversations (conv_id) may list some that have no turns; they end at the root. Repeated turns
    count each time. Without any conversation there are no nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(" ", F.col("at"), F.length(role), role, text), 256)
    x, y = (F.conv(F.substring(digest, at, 15), 16, 10) for at in (1, 16))
    placed = numbered(turns.where("conv_id is not null")).select("conv_id", (F.col("at") + 1).alias("at"), F.length(text).alias("chars"), (F.col("at") + 1 == F.col("size")).alias("last"), pair(x, y, ("x", "y")).alias("value"))
    placed = stored(placed, "turns")
    members = placed.where("at = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        members = members.union(conversations.where("conv_id is not null").select("conv_id", F.lit(True)))
    nothing = pair(F.lit(0), F.lit(0), ("x", "y"))
    roots = members.groupBy("conv_id").agg(F.bool_and("last").alias("last")).select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(0).alias("chars"), "last", nothing.alias("value"))

    named = halved(placed.unionByName(roots), both_names, nothing, lambda given, first, second: (given, both_names(given, first)))
    parent = F.when(F.col("at") > 0, F.col("given"))
    named = stored(named.select(*PLACE, "chars", "last", parent.alias("parent"), both_names(F.col("given"), F.col("value")).alias("name")), "named")

    size = named.groupBy("name", "at", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.count_if("last").alias("ends"))
    own = size.select(*PLACE, pair(F.col("n") == F.col("ends"), (F.col("n") - 1) * F.col("chars"), ("leaves", "saved")).alias("value"))
    none = pair(F.lit(0), F.lit(0), ("leaves", "saved"))
    counted = stored(named.join(own, PLACE, "left").withColumn("value", F.coalesce("value", none)), "counted")
    below = halved(counted, both_totals, none, lambda given, first, second: (both_totals(given, second), given))
    total = both_totals(F.col("given"), F.col("value"))
    nodes = below.groupBy("name", "parent", F.col("at").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(total["leaves"]).alias("n_leaves"), F.sum(total["saved"]).alias("saved"))
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(children, "name").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    linked = look_up(nodes.where("depth > 0"), parents, "parent", "n_children").drop("n_children")
    linked = linked.unionByName(nodes.where("depth = 0"), allowMissingColumns=True).join(children, "name", "left")
    columns = ["name", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved"]
    return linked.select(*columns), named.where("last").select("name", "conv_id")


def list_digests(ends: DataFrame) -> DataFrame:
    """For each name, the SHA-256 digest of its conv_ids in ascending order, joined by commas.

    A digest takes its bytes in order, so the texts of a name pass one after another through one
    task. They come in pieces for RANGE ids each, and none is kept.
    """
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy("name", F.floor(F.col("conv_id") / RANGE).alias("range")).agg(piece.alias("ids"))
    ordered = pieces.select(F.concat_ws(" ", "name.x", "name.y").alias("key"), "name", "range", "ids").repartition("key").sortWithinPartitions("key", "range")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = name = digest = None
        for batch in batches:
            found = []
            for k, n, ids in zip(batch["key"].to_pylist(), batch["name"], batch["ids"].to_pylist()):
                if k == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key is not None:
                    found.append((name, digest.hexdigest()))
                key, name, digest = k, n.as_py(), hashlib.sha256(ids.encode())
            yield table(found)
        if key is not None:
            yield table([(name, digest.hexdigest())])

    def table(found: list) -> pa.RecordBatch:
        kind = pa.struct([("x", pa.int64()), ("y", pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], kind), pa.array([x[1] for x in found], pa.string())], ["name", "ends_sha256"])

    return ordered.mapInArrow(run, "name struct<x: long, y: long>, ends_sha256 string")


def node_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of a prefix trie, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    found = nodes.join(list_digests(ends), "name", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
