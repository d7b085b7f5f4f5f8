import random
import re

import pytest

from flightdeck.llm import blocks, near_duplicates as nd
from tests.conftest import ODD, SF


def brute_force(rows):
    """Set size, smallest reachable id and number of links of each row, from all pairs."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    lists, links = {}, [0] * len(rows)
    for i, s in enumerate(sets):
        shared = {}
        for shingle in s:
            for j in lists.setdefault(shingle, []):
                shared[j] = shared.get(j, 0) + 1
            lists[shingle].append(i)
        for j, n in shared.items():
            if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                root[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)], links[i]) for i, (doc_id, _) in enumerate(rows))


def copies_with_edits():
    pick = random.Random(2)
    rows, line = [], "this very common line stands in a third of all the texts".split()
    for _ in range(12):
        original = [f"w{pick.randint(0, 300)}" for _ in range(pick.randint(3, 90))]
        for _ in range(pick.randint(1, 12)):
            words = list(original)
            for _ in range(pick.randint(0, 4)):
                words[pick.randrange(len(words))] = f"x{pick.randint(0, 9)}"
            rows.append(words + line if pick.random() < 0.4 else words)
    texts = [" ".join(w) for w in rows] + ["", None, " \n", "One", "one", "one two", "a b c d", "a b c d", "a b c d e", "é É", "é é", "na " * 300, "na " * 40]
    return [(i * 37 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("small", [False, True])
def test_groups_equal_brute_force(spark, monkeypatch, small):
    if small:  # many blocks, and clusters dealt into parts
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
        monkeypatch.setattr(blocks, "RANGE_BYTES", 3000)
        monkeypatch.setattr(nd, "CLUSTER_BYTES", 2000)
    rows = copies_with_edits()
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (9, None)], "doc_id long, text string")
    got = nd.near_duplicates(docs.selectExpr("*", "1 as n", "2 as digest")).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == ["(4, 1, 4, 2)", "(4, 1, 4, 2)", "(9, 0, 9, 0)", "(None, 1, 4, 2)"]
    assert nd.near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("tables", [SF, ODD])
def test_whole_tables(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, nd.duplicate_groups(spark, tables).collect())) == brute_force(rows)
