"""Quality rules, tokens and fingerprints, each against a plain rewrite of its definition."""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from flightdeck.llm import fingerprints
from flightdeck.llm.bpe import WordBpe, encode_and_decode, ids_and_text_digests
from flightdeck.llm.encode import encode_together
from flightdeck.llm.fingerprints import edit_sensitivity, fingerprint
from flightdeck.llm.quality_rules import judge_quality, quality_measures
from flightdeck.llm.token_files import stored_token_digests, write_tokens
from tests.conftest import ODD, SF

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TABLES = pytest.mark.parametrize("tables", [SF, ODD])


def documents(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)


@TABLES
def test_quality_measures(spark, tables):
    texts = documents(spark, tables)
    got = quality_measures(spark, tables).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got} == {i: plain_measures(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in got)


def test_compression_tells_junk_from_prose(spark):
    pick = random.Random(1)
    syllables = ["the", "re", "an", "ti", "on", "ed", "ou", "st", "ing", "ble", "w", "sh", "or", "at", "mo", "li"]
    prose = " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(900))
    noise = " ".join("".join(chr(pick.randint(33, 126)) for _ in range(12)) for _ in range(300))
    rows = [(1, prose), (2, noise), (3, " ".join(f"item{i % 7}{i} costs" for i in range(900))), (4, None), (5, ""), (6, prose + " " + noise * 2)]
    got = judge_quality(spark.createDataFrame(rows, "kept int, text string"))
    assert {r.row.kept: r.kept for r in got.collect()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    assert judge_quality(got.select("row.*").limit(0)).collect() == []


def test_junk_after_the_last_full_chunk_is_found(spark):
    pick = random.Random(2)
    syllables = ["the", "re", "an", "ti", "on", "ed", "ou", "st", "ing", "ble", "w", "sh", "or", "at", "mo", "li"]
    prose = " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(3000))
    # Made up for the test: random bytes, encoded as in a mail attachment.
    junk = base64.b64encode(pick.randbytes(4000)).decode()
    sizes = [(4096, 3800), (8192, 4000), (4096, 1500), (4096, 3000), (500, 500), (1000, 3000), (1000, 1000), (2100, 2100)]
    rows = [(prose[:a] + " " + junk[:b], False) for a, b in sizes] + [(prose[: a + b], True) for a, b in [*sizes, (4096, 1), (4096, 0)]]
    judged = judge_quality(spark.createDataFrame(rows, "text string, sound boolean")).collect()
    assert [r.kept for r in judged] == [r.row.sound for r in judged]


@TABLES
def test_token_digests(spark, tables):
    library = Tokenizer.from_file(TOKENIZER)
    expected = {}
    for i, t in documents(spark, tables).items():
        ids = library.encode(t, add_special_tokens=False).ids
        expected[i] = (len(ids), sha(b"".join(x.to_bytes(4, "little") for x in ids)), sha(library.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r[1:]) for r in ids_and_text_digests(spark, tables).collect()} == expected


def test_odd_texts_encode_as_the_library_does(spark):
    library, own = Tokenizer.from_file(TOKENIZER), WordBpe(open(TOKENIZER).read())
    pick = random.Random(4)
    texts = ["", "a<|endoftext|>b <|startoftext|><|endoftext|>", "ΑΣ ΣΑΣ İstanbul ẞ", "é a b\x85c\x1cd", "𝔘 🤖🤖 漢字かな ½ ² ٣", "a" * 300, "ab" * 200, "don't I'LL we've 's", "\x00​﻿", "हिन्दी ไทย"]
    texts += ["".join(pick.choice("abcdeinrst'thé.,!1 ") for _ in range(pick.randint(1, 60))) for _ in range(500)]
    texts += ["".join(chr(pick.choice([pick.randint(32, 591), pick.randint(768, 12543), pick.randint(32, 126)])) for _ in range(20)) for _ in range(500)]
    assert [own.encode(t) for t in texts] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    docs = spark.createDataFrame([(1, None, 1), (2, texts[1], 2)], "ids int, text string, decoded int")
    assert [(r.row.ids, r.ids, r.decoded) for r in encode_and_decode(docs, TOKENIZER).collect()] == [(1, [], ""), (2, own.encode(texts[1]), library.decode(own.encode(texts[1]), skip_special_tokens=False))]


@TABLES
def test_token_files(spark, tables):
    library, start, expected = Tokenizer.from_file(TOKENIZER), 0, {}
    for i, t in sorted(documents(spark, tables).items()):
        ids = [*library.encode(t, add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in stored_token_digests(spark, tables).collect()} == expected


def test_words_encoded_together_get_their_own_ids():
    library = Tokenizer.from_file(TOKENIZER)
    words = [*(f"wörd{i},don't" for i in range(250)), "\u0301a", "\u00a0", "<|endoftext|>"]
    for some in (words, [*words, "a\0b", "\0"], words[:1]):
        ids, sizes = encode_together(library, some)
        expected = [library.encode(w, add_special_tokens=False).ids for w in some]
        assert (ids.tolist(), sizes.tolist()) == (sum(expected, []), [len(x) for x in expected])


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 1, str(tmp_path / "none"))
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0


@TABLES
def test_edit_sensitivity(spark, monkeypatch, tables):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 90)
    texts = documents(spark, tables)
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in edit_sensitivity(spark, tables).collect()}
    prints = {}
    for i, after in zip(order, [*order[1:], order[0]]):
        third = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - third] + texts[after][:third]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(texts[i]), sha(edited))
        assert prints.setdefault(texts[i], got[i].fingerprint) == got[i].fingerprint
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        if got[i].fingerprint == got[after].fingerprint:
            assert got[i].near_next == 1
    long = [r for r in got.values() if r.n_chars > 300]
    assert sum(r.near_edited for r in long) / len(long) > 0.45
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_fingerprints_see_order(spark):
    pick = random.Random(3)
    words = [f"w{pick.randint(0, 10**6)}" for _ in range(200)]
    turned = [w for i in range(0, 200, 4) for w in words[i : i + 4][::-1]]
    texts = [" ".join(words), " ".join(words[:150] + words[:50]), " ".join(words[100:] + words[:100]), " ".join(turned), "", None, "a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "marks int, text string")
    got = {r.row.marks: r.fingerprint for r in fingerprint(rows).collect()}
    marks = {i: {x[k : k + 8] for k in range(0, len(x), 8)} for i, x in got.items()}
    assert len(marks[0] & marks[1]) > len(marks[0] & marks[3])
    assert len(marks[0] & marks[2]) > 0.8 * len(marks[0])
    assert got[4] == got[5] == "" and len(got[6]) == 8


def shared_marks(spark, pairs):
    rows = spark.createDataFrame([(i, side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)], "pair int, side int, text string")
    marks = {(r.row.pair, r.row.side): {r.fingerprint[k : k + 8] for k in range(0, len(r.fingerprint), 8)} for r in fingerprint(rows).collect()}
    return [len(marks[i, 0] & marks[i, 1]) / max(len(marks[i, 0]), len(marks[i, 1])) for i in range(len(pairs))]


def test_fingerprints_of_repetitive_texts_see_edits(spark):
    pick = random.Random(5)
    texts = [" ".join([f"w{pick.randint(0, 10**6)}" for _ in range(40)] * 150) for _ in range(12)]
    edited = [a[: len(a) * 2 // 3] + b[: len(b) // 3] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert max(shared_marks(spark, list(zip(texts, edited)))) < 0.9


def test_fingerprints_of_texts_without_spaces_survive_an_insertion(spark):
    pick = random.Random(6)
    # Made up for the test: random Chinese and Thai characters.
    texts = ["".join(chr(pick.randint(low, high)) for _ in range(600)) for low, high in [(0x4E00, 0x9FA5), (0x0E01, 0x0E2E)]]
    assert min(shared_marks(spark, [(x, x[5] + x) for x in texts])) > 0.8
