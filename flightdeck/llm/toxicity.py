"""Toxicity scores by weak supervision.

Many weak voters each say "toxic" or nothing: insult words of a short lexicon, and spellings
(words and word beginnings) that stand out in texts labelled toxic. A generative model learns from
the votes alone how accurate each voter is and which voters merely echo each other, and turns the
votes of a text into a posterior. A linear classifier trained on these posteriors then scores every
text from how often the voters' spellings occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import find
from .texts import cuts, per_text
from .words import Words, split_words, word_hashes

LEXICON = ["idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown"]

#: Labelled rows that voters and classifier are fitted on, at most.
FIT_ROWS = 12_000
#: Spellings that become voters, at most, besides the lexicon.
VOTERS = 400
#: A spelling is a whole word, or so many bytes at the beginning of a longer one.
BEGINNINGS = (4, 5, 6, 7)
#: A voter's spelling is in at least so many toxic texts, and so many times as common there.
LEAST_TEXTS, LEAST_LIFT = 5, 12.0
THRESHOLD = 0.7

#: All ASCII characters but letters divide words here.
BETWEEN = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])


def spellings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all spellings in lower-cased texts, and the text of each."""
    words = split_words(texts, lower=True, between=BETWEEN)
    sizes, text = words.ends - words.starts, words.text_of()
    hashes, owners = [word_hashes(words)], [text]
    for n in BEGINNINGS:
        longer = sizes > n
        starts = words.starts[longer]
        hashes.append(word_hashes(Words(words.data, starts, starts + n, words.first)) + np.uint64(n))  # n keeps them apart from whole words
        owners.append(text[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def occurrences(texts: pa.Array, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, voter and how often the voter's spelling stands in the text, where it does."""
    hashes, text = spellings(texts)
    at, found = find(voters, hashes)
    pairs, times = np.unique(text[found] * len(voters) + at[found], return_counts=True)
    return pairs // len(voters), pairs % len(voters), times


def choose_voters(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the lexicon and of the spellings that stand out in toxic texts (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in cuts(batch["text"]):
                hashes, text = spellings(batch["text"].slice(a, b - a))
                order = np.lexsort((text, hashes))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                keys, at = np.unique(hashes[new], return_inverse=True)
                toxic = np.bincount(at, weights=batch["toxic"].slice(a, b - a).to_numpy()[text[new]], minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(keys)))], ["spelling", "toxic", "texts"])

    n = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = n[0] or 0, n[1] - (n[0] or 0)
    counted = labelled.mapInArrow(count, "spelling long, toxic long, texts long").groupBy("spelling").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    lift = (F.col("toxic") / (toxic + 1)) / ((F.col("texts") - F.col("toxic") + 1) / (clean + 1))
    best = counted.where((F.col("toxic") >= LEAST_TEXTS) & (lift >= LEAST_LIFT)).orderBy(F.desc(F.col("toxic") * F.log(lift)), "spelling").limit(VOTERS).collect()
    lexicon = word_hashes(split_words(pa.array(LEXICON)))
    return np.unique(np.concatenate([lexicon, np.array([r["spelling"] for r in best], np.int64).view(np.uint64)]))


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability that each row of votes (0 or 1) is toxic.

    Expectation maximisation for the share of toxic texts and each voter's rate of votes in
    either class. A voter that keeps silent abstains, so only votes are evidence; that no voter
    speaks at all counts as a vote of its own. A voter's evidence is divided among the voters
    it correlates with inside the toxic class, so many spellings of one insult count about once.
    """
    votes = np.column_stack([votes, votes.sum(1) == 0])
    toxic = np.where(votes[:, -1] > 0, 0.02, 0.9)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 0.001, 0.5)
        hit = (toxic @ votes + 0.1) / (toxic.sum() + 1)
        slip = ((1 - toxic) @ votes + 0.1) / ((1 - toxic).sum() + 1)
        centred = (votes - hit) * np.sqrt(toxic)[:, None]
        spread = np.sqrt((centred**2).sum(0)) + 1e-9
        echoes = np.maximum((centred.T @ centred) / np.outer(spread, spread), 0)
        np.fill_diagonal(echoes, 1)
        evidence = votes @ (np.log(hit / slip) / np.sqrt(echoes.sum(0)))
        toxic = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -30, 30)))
    return toxic


def fit_linear(features: np.ndarray, targets: np.ndarray, steps: int = 12, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant) by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        weights -= np.linalg.solve(curve, x.T @ (p - targets) + penalty * weights)
    return weights


def fit_toxicity(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Voters and weights from at most FIT_ROWS rows (text, toxic), chosen by the hash of their text.

    Without any rows, each lexicon word speaks for toxicity by itself.
    """
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("text"), "toxic").limit(FIT_ROWS)
    voters = choose_voters(rows)

    def start():
        def run(texts: pa.Array) -> dict[str, pa.Array]:
            text, voter, times = occurrences(texts, voters)
            first = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            return {name: pa.ListArray.from_arrays(pa.array(first), pa.array(x.astype(np.int32))) for name, x in (("voter", voter), ("times", times))}

        return run

    heard = per_text(rows, "text", start, "voter array<int>, times array<int>", keep=["toxic"]).select("voter", "times").collect()
    if not heard:
        return voters, np.append(np.full(len(voters), 4.0), -3.0)
    counts = np.zeros((len(heard), len(voters)))
    for i, r in enumerate(heard):
        counts[i, r["voter"]] = r["times"]
    return voters, fit_linear(np.log2(1 + counts), label_model((counts > 0).astype(float)))


def score_toxicity(docs: DataFrame, fitted: tuple[np.ndarray, np.ndarray], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return row (a struct of the input columns, or those in keep) and score, from 0 to 1, for every whole text.

    A null or empty text gets the score of a text that no voter objects to.
    """
    voters, weights = fitted

    def start():
        def run(texts: pa.Array) -> dict[str, np.ndarray]:
            text, voter, times = occurrences(texts, voters)
            sums = np.bincount(text, weights=np.log2(1 + times) * weights[voter], minlength=len(texts))
            return {"score": 1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30)))}

        return run

    return per_text(docs, text_col, start, "score double", keep)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    # At most FIT_ROWS labels, so that they may be sent to all tasks and the texts stay in place.
    labels = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    fitted = fit_toxicity(docs.join(F.broadcast(labels), "doc_id"))
    scored = score_toxicity(docs, fitted, keep=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
