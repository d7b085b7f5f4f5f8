import hashlib
import random
from collections import defaultdict

from flightdeck.llm import prefix_trie
from flightdeck.llm.prefix_trie import node_digests
from flightdeck.llm.turns import numbered

TURNS = "conv_id long, turn int, role string, text string"


def brute(sequences):
    """Every node by its turns, with all figures counted from the sequences."""
    members = defaultdict(list)
    for i in sorted(sequences):
        for depth in range(len(sequences[i]) + 1):
            members[tuple(sequences[i][:depth])].append(i)
    rows = set()
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = sum(len(x) == len(node) + 1 for x in below)
        leaves = sum(not any(y[:-1] == x for y in below if y) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(i) for i in ids if len(sequences[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((ids[0], len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_a_count_over_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RANGE", 7)
    pick = random.Random(3)
    # Made-up turns: few different ones, so that many conversations begin alike; one is long.
    talk = {i: [(pick.choice(["user", "assistant"]), pick.choice(["", "a", "bc"])) for _ in range(pick.choice([1, 2, 3, 5, 9]))] for i in range(-4, 60)}
    talk[77] = [("user", "a")] * 150
    talk[78] = talk[77][:140]
    rows = [(i, n, *turn) for i, turns in talk.items() for n, turn in enumerate(turns)]
    pick.shuffle(rows)
    talk |= {500: [], 3: talk[3]}
    got = node_digests(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")).collect()
    assert {tuple(r) for r in got} == brute(talk) and len(got) == len({(r.conv_id, r.depth) for r in got})


def test_order_of_odd_turns_and_clashing_columns(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, None), (1, 2, "b", "z"), (1, 2, "a", "zz"), (None, 0, "x", "y"), (2, 0, "", "")]
    turns = spark.createDataFrame(rows, TURNS)
    placed = numbered(turns).where("conv_id = 1").orderBy("at").collect()
    assert [(r.at, r.turn, r.role, r.size) for r in placed] == [(0, None, None, 4), (1, 2, "a", 4), (2, 2, "b", 4), (3, 2, "b", 4)]
    expected = brute({1: [("", ""), ("a", "zz"), ("b", "z"), ("b", "z")], 2: [("", "")]})
    extra = turns.selectExpr("*", "1 as value", "2 as name", "3 as depth")
    assert {tuple(r) for r in node_digests(extra).collect()} == expected


def test_no_conversations_no_nodes(spark):
    assert node_digests(spark.createDataFrame([], TURNS)).count() == 0
