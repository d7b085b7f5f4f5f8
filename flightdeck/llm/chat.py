"""Conversations from reply trees: every branch of a tree is ranked, and the best become training texts.

Messages name the message they answer. Self-joins over ever longer hops (1, 2, 4, ... messages up)
list the messages between each leaf and its root, so a thread of a thousand replies takes ten
joins. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .graphs import stored
from .turns import numbered

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other common chat formats, split after the first character. One
#: backslash more after that character makes each of them harmless text.
FIRST, REST = r"([<\[])", r"(\||/?INST\]|/?s>)"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, FIRST + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, FIRST + r"\\(\\*)" + REST, "$1$2$3")


def keyed(messages: DataFrame) -> DataFrame:
    """Wrap tree in a struct, which joins with its equals also where the tree in it is null."""
    return messages.withColumn("tree", F.struct("tree"))


def branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """List the messages of each tree's best branches: tree, leaf, branch (1 is best), up, id.

    messages has tree, id, parent and score. A branch runs from a leaf to its root; up counts
    the replies from a message down to the leaf. Branches rank by mean score (null: 0), then by leaf.
    A message whose parent is null or missing is a root. Parents that form a circle are an error.
    Messages with a null tree make up one tree. No id may occur twice in a tree; see once_each.
    """
    messages = keyed(messages)
    hop = stored(messages.join(messages.select("tree", F.col("id").alias("parent")), ["tree", "parent"]).select("tree", "id", "parent"), "hops")
    hops, most = [], messages.count()
    while not hop.isEmpty():
        if 1 << len(hops) > most:
            raise ValueError("the parents of some messages form a circle")
        hops.append(hop)
        further = hop.select("tree", F.col("id").alias("parent"), F.col("parent").alias("above"))
        hop = stored(hop.join(further, ["tree", "parent"]).select("tree", "id", F.col("above").alias("parent")), "hops")
    answered = hops[0].select("tree", F.col("parent").alias("id")) if hops else messages.select("tree", "id").limit(0)
    paths = messages.select("tree", F.col("id").alias("leaf"), F.lit(0).alias("up"), "id").join(answered, ["tree", "id"], "left_anti")
    for i in reversed(range(len(hops))):
        above = paths.join(hops[i], ["tree", "id"]).select("tree", "leaf", (F.col("up") + (1 << i)).alias("up"), F.col("parent").alias("id"))
        paths = stored(paths.select("tree", "leaf", "up", "id").unionByName(above), "paths")
    scores = paths.join(messages.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    ranked = scores.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))).drop("score")
    chosen = paths.join(ranked if best is None else ranked.where(F.col("branch") <= best), ["tree", "leaf"])
    return chosen.withColumn("tree", F.col("tree.tree"))


def once_each(messages: DataFrame) -> DataFrame:
    """One row for each message id of a tree: of several, the least by parent, score, role and text.

    Messages without an id are left out, as no branch can name them.
    """
    least = F.min(F.struct("parent", "score", "role", "text")).alias("message")
    return messages.where("id is not null").groupBy("tree", "id").agg(least).select("tree", "id", "message.*")


def format_branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """Write each chosen branch as one conversation: tree, branch, n_turns, formatted, loss.

    messages has tree, id, parent, score, role and text; a null role or text is empty. loss
    holds the places (start, length, in characters) of the texts that a model learns from,
    those of the role LEARNED. Control strings inside roles and texts are escaped. Repeated ids
    count once, and messages without an id are left out (once_each).
    """
    return formatted(stored(once_each(messages), "messages"), best)


def formatted(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """format_branches for messages of which no id occurs twice in a tree."""
    chosen = keyed(branches(messages, best)).join(keyed(messages).select("tree", "id", "role", "text"), ["tree", "id"])
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = chosen.select("tree.tree", "branch", "up", (F.col("role") == LEARNED).alias("learned"), F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree", "branch").orderBy(F.desc("up"))
    turns = turns.withColumn("start", F.sum(size).over(before) - F.length("body") - len(END))
    written = F.struct(-F.col("up"), F.concat("head", "body", F.lit(END)).alias("turn"), F.when(F.col("learned"), F.struct("start", F.length("body").alias("length"))).alias("loss"))
    grouped = turns.groupBy("tree", "branch").agg(F.sort_array(F.collect_list(written)).alias("turns"))
    return grouped.select("tree", "branch", F.size("turns").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"), F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss"))


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), where each row answers the one before.

    Rows go by turn; equal turns by role, then text; null turns come last. Rows with a null conv_id
    are one conversation.
    """
    numbers = numbered(conversations, [F.asc_nulls_last("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")]).withColumn("id", F.col("at") + 1)
    parent = F.when(F.col("id") > 1, F.col("id") - 1)
    return stored(numbers.select(F.col("conv_id").alias("tree"), "id", parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text"), "threads")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then read turns and learned texts back from the output as digests."""
    written = formatted(threads(conversations))
    marks = r"<\|turn\|>|<\|end\|>"
    pieces = F.filter(F.split("formatted", marks), lambda x: x != "")
    turns = F.transform(pieces, lambda x: F.concat(unescape(F.substring_index(x, TEXT, 1)), F.lit("\n"), unescape(F.substring(x, F.instr(x, TEXT) + len(TEXT), F.length(x))), F.lit("\n")))
    learned = F.transform("loss", lambda x: unescape(F.substring("formatted", x["start"].cast("int") + 1, x["length"])))
    read = written.select("tree", "n_turns", "formatted", F.array_join(turns, "").alias("turns"), F.array_join(learned, "").alias("learned"))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.col("n_turns").cast("long").alias("n_turns"),
        F.sha2(F.encode("turns", "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
