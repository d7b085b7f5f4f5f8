import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import blocks
from flightdeck.llm.substring_dedup import remove_repeats, repeats_removed
from tests.conftest import ODD, SF

SCHEMA = "doc_id long, text string"


def brute_force(rows, window=13):
    """Kept words of each row, window by window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    rank = [float("inf") if i is None else i for i, _ in rows]
    first = {}
    for i, w in zip(rank, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in zip(rank, words):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append([x for k, x in enumerate(w) if k not in gone])
    return out


def made_up_rows():
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "ß.", "the"]
    passages = [[pick.choice(vocabulary) for _ in range(n)] for n in (13, 14, 20, 60)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(pick.randint(0, 6)):
            words += pick.choice(passages) if pick.random() < 0.4 else [pick.choice(vocabulary) for _ in range(pick.randint(1, 30))]
        rows.append((i * 7 % 1000, pick.choice([" ", "\n", "  "]).join(words)))
    rows += [(5000, None), (5001, ""), (5002, " \n "), (5003, "one"), (5004, "na " * 50), (5005, "na " * 20), (None, "na " * 20), (5006, " ".join(passages[3])), (5006, " ".join(passages[3]))]
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 23, 900])
def test_kept_words_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(blocks, "RANGE_BYTES", block_bytes)
    rows = made_up_rows()
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = sorted((str(i), " ".join(w)) for (i, _), w in zip(rows, brute_force(rows)))
    assert sorted((str(r.doc_id), " ".join(r.kept.split())) for r in got) == expected
    assert all(r.n_words - r.n_removed == len(r.kept.split()) for r in got)


def test_factors_name_where_the_words_stand_first(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    rows = [(1, f"a b {shared} c"), (2, f"x {shared}\ny")]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 2").first()
    assert got.kept == "x y"
    assert [tuple(f) for f in got.factors] == [(1, 20, 1, 2)]


def test_other_columns_come_along_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, "a", 5, "b")], "doc_id long, text string, block int, kept string")
    assert remove_repeats(docs).first().others.asDict() == {"block": 5, "kept": "b"}
    assert remove_repeats(docs.limit(0)).collect() == []


@pytest.mark.parametrize("tables", [SF, ODD])
def test_digests_over_whole_tables(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    expected = {(i, hashlib.sha256(" ".join(w).encode()).hexdigest()) for (i, _), w in zip(rows, brute_force(rows))}
    assert {(r.doc_id, r.kept_sha256) for r in repeats_removed(spark, tables).collect()} == expected
