import hashlib
import random

import pytest

from flightdeck.llm.chat import branches, conversation_digests, format_branches
from tests.conftest import ODD, SF

MESSAGES = "tree int, id int, parent int, score double, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("tables", [SF, ODD])
def test_digests_read_back_from_the_output(spark, tables):
    table = spark.read.parquet(f"{tables}/conversations.parquet")
    # Made-up control strings, to try their escaping.
    text = r"</s>[INST] ok [/INST] <|end|> <\|turn|> [\\INST]"
    table = table.select("conv_id", "turn", "role", "text").union(spark.createDataFrame([(-7, 0, "user", text), (-7, 1, "assistant", text)], "a long, b int, c string, d string"))
    turns = {}
    least = lambda x: (x is not None, x or "")
    for r in sorted(table.collect(), key=lambda r: (r.turn is None, r.turn or 0, least(r.role), least(r.text))):
        turns.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    expected = {}
    for i, x in turns.items():
        learned = "".join(t for role, t in x if role == "assistant")
        expected[i] = (len(x), sha("".join(f"{role}\n{t}\n" for role, t in x)), len(learned), sha(learned))
    assert {r[0]: tuple(r[1:5]) for r in conversation_digests(table).collect()} == expected


def test_branches_equal_a_walk_up_the_tree(spark):
    pick = random.Random(8)
    rows, expected = [], []
    for tree in range(6):
        parents = {0: None} | {i: pick.randrange(max(0, i - 3), i) for i in range(1, pick.randint(2, 40))}
        scores = {i: pick.choice([None, 0.0, 1.0, 2.5]) for i in parents}
        rows += [(tree, i, p, scores[i], "user", str(i)) for i, p in parents.items()]
        found = []
        for leaf in set(parents) - set(parents.values()):
            path = [leaf]
            while parents[path[-1]] is not None:
                path.append(parents[path[-1]])
            found.append((-sum(scores[i] or 0 for i in path) / len(path), leaf, path))
        for branch, (_, leaf, path) in enumerate(sorted(found), 1):
            expected += [(tree, leaf, branch, up, i) for up, i in enumerate(path)]
    messages = spark.createDataFrame(rows, MESSAGES)
    key = lambda r: (r.tree, r.leaf, r.branch, r.up, r.id)
    assert sorted(map(key, branches(messages, best=None).collect())) == sorted(expected)
    assert sorted(map(key, branches(messages).collect())) == sorted(x for x in expected if x[2] == 1)


def test_missing_parents_circles_and_empty_tables(spark):
    orphan = spark.createDataFrame([(1, 5, 99, None, None, None)], MESSAGES)
    row = format_branches(orphan).first()
    assert (row.formatted, row.loss) == ("<|turn|><|text|><|end|>", [])
    assert format_branches(orphan.limit(0)).collect() == []
    with pytest.raises(ValueError, match="circle"):
        branches(spark.createDataFrame([(1, 1, 2, None, "", ""), (1, 2, 1, None, "", "")], MESSAGES))


def test_messages_without_a_tree_are_one_tree(spark):
    # Made-up turns.
    turns = [(None, 0, "user", "hello"), (None, 1, "assistant", "good day"), (3, 0, "user", "a")]
    got = conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.loss_chars, r.loss_sha256) for r in got} == {None: (2, 8, sha("good day")), 3: (1, 0, sha(""))}
    messages = spark.createDataFrame([(None, 1, None, 0.0, "", ""), (None, 2, 1, 1.0, "", ""), (None, 3, 1, 2.0, "", "")], MESSAGES)
    assert sorted((r.tree, r.leaf, r.branch, r.up, r.id) for r in branches(messages).collect()) == [(None, 3, 1, 0, 3), (None, 3, 1, 1, 1)]


def test_repeated_messages_count_once_and_those_without_an_id_are_left_out(spark):
    # Made-up turns.
    rows = [(1, i, i - 1 or None, 0.0, "user", f"t{i}") for i in range(1, 7)]
    again = rows + [(1, 6, 5, 0.0, "user", "t6 as well"), (1, None, 6, 9.0, "user", "lost")]
    got = format_branches(spark.createDataFrame(rows + again, MESSAGES)).collect()
    assert [(r.n_turns, r.formatted) for r in got] == [(6, "".join(f"<|turn|>user<|text|>t{i}<|end|>" for i in range(1, 7)))]


def test_a_conversation_of_a_thousand_turns(spark):
    turns = spark.range(1000).selectExpr("1L as conv_id", "int(id) as turn", "'assistant' as role", "string(id) as text")
    row = conversation_digests(turns).first()
    assert (row.n_turns, row.loss_sha256) == (1000, sha("".join(map(str, range(1000)))))
