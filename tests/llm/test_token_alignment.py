import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from flightdeck.llm import texts as text_slices
from flightdeck.llm import token_alignment
from flightdeck.llm.bpe import byte_letters
from flightdeck.llm.perfect_hash import PerfectHash
from flightdeck.llm.token_alignment import align_tokens, alignment_digests
from tests.conftest import ODD

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = ["plain words, some twice: words", None, "", " ", "two  spaces\n\tand lines ", "ｆｕｌｌ width ﬁ", "<|endoftext|> </s><s> <0x41>", "漢字 \U0001f600 é é", "\x00 \x01", "a" * 3000, " " * 2_000_000 + "x", "▁ piece mark"]


def plain_alignment(texts):
    """Ids and links of each text, found byte by byte."""
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    undo = {letter: byte for byte, letter in byte_letters().items()}
    for text in texts:
        whole = f" {text or ''}".encode()
        found = first.encode(whole.decode(), add_special_tokens=False)
        names = [second.id_to_piece(i) for i in second.encode(text or "")]
        a = [bytes(undo[c] for c in x) for x in found.tokens]
        b = [bytes([int(x[3:-1], 16)]) if len(x) == 6 and x.startswith("<0x") else x.replace("▁", " ").encode() for x in names]
        if not text or b"".join(a) != whole or b"".join(b) != whole:
            yield [], [], []
            continue
        owners = zip(*([i for i, x in enumerate(side) for _ in x] for side in (a, b)))
        yield found.ids, second.encode(text), list(dict.fromkeys(owners))


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_links_and_counts_equal_a_walk_over_the_bytes(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(text_slices, "SLICE_BYTES", block // 3)
    monkeypatch.setattr(token_alignment, "BRANCHES", 2)
    texts = ODD_TEXTS[:10] + ODD_TEXTS[11:] + [f"words number {i} of many" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as keys", "2 as block").repartition(5)
    expected = list(plain_alignment(texts))
    held = Counter(pair for a, b, links in expected for pair in {(a[i], b[j]) for i, j in links})
    got = {r.doc_id: r for r in align_tokens(docs).collect()}
    assert len(got) == len(texts)
    for i, (a, b, links) in enumerate(expected):
        assert (got[i].a, got[i].b, list(zip(got[i].link_a, got[i].link_b))) == (a, b, links)
        assert got[i].counts == [held[a[x], b[y]] for x, y in links]


def test_digests_of_the_odd_documents(spark):
    rows = spark.read.parquet(f"{ODD}/documents.parquet").select("doc_id", "text").collect()
    expected = list(plain_alignment([r.text for r in rows]))
    held = Counter(pair for a, b, links in expected for pair in {(a[i], b[j]) for i, j in links})
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    wanted = set()
    for row, (a, b, links) in zip(rows, expected):
        groups, counts = [], [held[a[i], b[j]] for i, j in links]
        for i, j in links:
            if groups and (i in groups[-1][0] or j in groups[-1][1]):
                groups[-1] = (groups[-1][0] | {i: a[i]}, groups[-1][1] | {j: b[j]})
            else:
                groups.append(({i: a[i]}, {j: b[j]}))
        text = ";".join("|".join(",".join(map(str, side.values())) for side in group) for group in groups)
        best = sum(n == most[a[i]] for n, (i, _) in zip(counts, links))
        wanted.add((row.doc_id, len(a), len(b), len(groups), len(links), best, sum(counts), hashlib.sha256(text.encode()).hexdigest() if a else ""))
    assert {tuple(r) for r in alignment_digests(spark, ODD).collect()} == wanted


def test_very_long_white_space_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, ODD_TEXTS[10])], "doc_id long, text string")
    row = align_tokens(docs).first()
    assert (row.a, row.b) == next(plain_alignment([ODD_TEXTS[10]]))[:2]
    assert align_tokens(docs.limit(0)).collect() == []


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 64, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 60, n).astype(np.uint64))
        function = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())
        assert np.array_equal(np.sort(function(keys)), np.arange(len(keys)))
        assert function(keys ^ np.uint64(1 << 62)).max(initial=-1) < max(1, len(keys))
