"""Log probabilities of texts under a log-bilinear neural language model.

The model predicts a word in two steps: its class from the vectors of the classes of the few words
before it, then the word within its class by its count. The most frequent words are classes of
their own. All other words that training saw more than once are put into classes by the texts they
stand in, so words of one language or subject come together. The words, their counts and classes
cover the whole corpus and grow with it; they are exchanged in packed blocks and never pass through
one place. Each task trains the model with noise-contrastive estimation on all texts it reads, and
the averages of the tasks' parameters are the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import ask, find, in_blocks, with_answers
from .graphs import stored
from .texts import cuts
from .words import Words, mix, split_words, word_hashes

#: Words that are classes of their own.
VOCABULARY = 254
#: Other words are put into 2 ** SIDES classes. Two more are words seen once or never, and the end.
SIDES = 6
KINDS = 1 << SIDES
CONTEXT = 4
SIZE = 16
BATCH = 4096
NOISE = 64
RATE = 0.1

#: A word's count in a block's training texts, and on which sides of the average these texts lie.
PART = np.dtype([("count", "<i4"), ("sides", "i1", (SIDES,))])
#: Its count in all of them, and its class; lead marks one block among all that hold the word.
COUNT = np.dtype([("count", "<i8"), ("lead", "u1"), ("kind", "u1")])


@dataclass
class Model:
    """Word vectors as context and as target, weights of the places before a word, and constants."""

    words: np.ndarray
    context: np.ndarray
    target: np.ndarray
    places: np.ndarray
    constant: np.ndarray

    @staticmethod
    def new(words: np.ndarray, shares: np.ndarray) -> Model:
        draw = np.random.default_rng(7)
        vectors = draw.normal(0, 0.1, (2, len(shares), SIZE)).astype(np.float32)
        return Model(words, *vectors, np.ones((CONTEXT, SIZE), np.float32), np.log(shares).astype(np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.target, self.places, self.constant]

    def hidden(self, before: np.ndarray) -> np.ndarray:
        return sum((self.places[j] * self.context).take(before[:, j], 0) for j in range(CONTEXT))

    def log_probabilities(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log probability of each class after the classes before it, normalised over all."""
        out = np.empty(len(classes))
        for a in range(0, len(classes), BATCH):
            scores = self.hidden(before[a : a + BATCH]) @ self.target.T
            scores += self.constant
            scores -= scores.max(1)[:, None]
            chosen = scores[np.arange(len(scores)), classes[a : a + BATCH]]
            out[a : a + BATCH] = chosen - np.log(np.exp(scores, out=scores).sum(1))
        return out

    def train(self, before: np.ndarray, classes: np.ndarray, shares: np.ndarray, draw: np.random.Generator, squares: list[np.ndarray]) -> None:
        """One pass of noise-contrastive estimation; the words of a batch share their noise words."""
        offset = np.log(NOISE * shares).astype(np.float32)
        sampled = draw.choice(len(shares), (len(classes) // BATCH + 1, NOISE), p=shares)
        for a in range(0, len(classes), BATCH):
            seen, word = before[a : a + BATCH], classes[a : a + BATCH]
            noise = sampled[a // BATCH]
            hidden = self.hidden(seen)
            wanted = self.target.take(word, 0)
            true = np.einsum("ij,ij->i", hidden, wanted) + self.constant[word] - offset[word]
            false = hidden @ self.target[noise].T + self.constant[noise] - offset[noise]
            up = sigmoid(-true)
            down = sigmoid(false)
            pull = up[:, None] * wanted - down @ self.target[noise]
            target = sums(word, up[:, None] * hidden, len(shares)) - sums(noise, down.T @ hidden, len(shares))
            constant = np.bincount(word, up, len(shares)) - np.bincount(noise, down.sum(0), len(shares))
            pulls = [sums(seen[:, j], pull, len(shares)) for j in range(CONTEXT)]
            context = sum(x * place for x, place in zip(pulls, self.places))
            places = np.stack([(x * self.context).sum(0) for x in pulls])
            for value, slope, square in zip(self.parameters(), [context, target, places, constant], squares):
                slope = slope / len(word)
                square += slope**2
                value += RATE * slope / np.sqrt(square + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Add up values by row number."""
    order = np.argsort(rows, kind="stable")  # a radix sort, as row numbers have 16 bits
    ordered = rows[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    out = np.zeros((n, values.shape[1]), values.dtype)
    out[ordered[starts]] = np.add.reduceat(values.take(order, 0), starts)
    return out


def sides_of_texts(keys: np.ndarray, which: np.ndarray, words: Words, learn: np.ndarray) -> np.ndarray:
    """For each distinct word, the mean place of the training texts around it, each side from -127 to 127.

    Every word votes for one end of each side, by its hash. A text's place is the mean vote of its
    words less that of all training texts, so texts that share frequent words lie close together.
    """
    votes = (mix(keys)[:, None] >> np.arange(SIDES, dtype=np.uint64) & np.uint64(1)).astype(np.int8) * 2 - 1
    times = np.maximum(np.bincount(which, learn, len(keys)), 1)
    out = np.empty((len(keys), SIDES), np.int8)
    for side in range(SIDES):
        vote = votes[which, side]
        sums_to = np.concatenate([[0], np.cumsum(vote, dtype=np.int64)])
        text = (sums_to[words.first[1:]] - sums_to[words.first[:-1]]) / np.maximum(words.counts, 1)
        average = vote @ learn / max(learn.sum(), 1)
        place = np.bincount(which, np.repeat(text - average, words.counts) * learn, len(keys)) / times
        out[:, side] = np.rint(np.clip(place * 254, -127, 127))
    return out


def contexts(classes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The classes before each class of several texts; before its start, a text has ends."""
    place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = np.full((CONTEXT, len(classes)), end, np.uint16)
    for j in range(CONTEXT):
        before[j, j + 1 :] = np.where(place[j + 1 :] > j, classes[: -(j + 1)], end)
    return before.T


def read_classes(packed: pa.Array, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of packed texts: first row, last row, classes, classes before each, and texts' sizes."""
    for a, b in cuts(packed):
        texts = packed.slice(a, b - a).to_pylist()
        classes = np.frombuffer(b"".join(texts), np.uint16)
        sizes = np.array([len(x) // 2 for x in texts])
        yield a, b, classes, contexts(classes, sizes, end), sizes


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where training holds.

    Returns id, n_tokens (words in lower case and one end), n_known (those that occur in
    training), train_tokens, base_score (unigram log10 probability with add-one smoothing) and
    score (the model's log10 probability). A null or empty text is its end alone. Without
    training texts all scores come from an untrained model. Repeated rows are scored alike and
    each counts in training.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    blocks, ranges = in_blocks(rows, F.octet_length("text"), "id", "text")

    def publish(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(table["text"], lower=True)
        keys, which = np.unique(word_hashes(words), return_inverse=True)
        learn = table["learn"].to_numpy()[words.text_of()].astype(np.float32)
        out = np.empty(len(keys), PART)
        out["count"] = np.bincount(which, learn, len(keys))
        out["sides"] = sides_of_texts(keys, which, words, learn)
        return keys, out

    def total(parts: np.ndarray, starts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        out = np.zeros(len(parts), COUNT)
        if len(parts):
            count = parts["count"].astype(np.int64)
            out["count"] = np.add.reduceat(count, starts)[number]
            out["lead"][starts] = 1
            for side in range(SIDES):
                out["kind"] += (np.add.reduceat(count * parts["sides"][:, side], starts) > 0)[number].astype(np.uint8) << side
        return out, np.ones(len(parts), bool)

    counts = stored(ask(blocks, publish, total, ranges, PART), "counts")
    n_distinct, frequent, kinds = summary(counts)
    n_texts = rows.where("learn").count()
    vocabulary = frequent["word"]
    rare, end = len(vocabulary) + KINDS, len(vocabulary) + KINDS + 1
    tokens, distinct = int(frequent["count"].sum() + kinds.sum()) + n_texts, n_distinct + (n_texts > 0)

    def classify(table: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        found: dict[str, list] = {"n_tokens": [], "n_known": [], "base_score": [], "within": [], "classes": []}
        text = table["text"].combine_chunks()
        for a, b in cuts(text):
            words = split_words(text.slice(a, b - a), lower=True)
            hashes = word_hashes(words)
            fact = known[1][find(known[0], hashes)[0]] if len(hashes) else np.empty(0, COUNT)
            at, own = find(vocabulary, hashes)
            count = fact["count"]
            classes = np.where(own, at, np.where(count > 1, len(vocabulary) + fact["kind"].astype(np.int64), rare))
            share = np.where(count > 1, count / np.maximum(kinds[fact["kind"]], 1), (count + 1) / (2 * kinds[KINDS] + 1))
            within = np.insert(np.where(own, 0, np.log(share)), words.first[1:], 0)
            classes = np.insert(classes, words.first[1:], end).astype(np.uint16)
            count = np.insert(count, words.first[1:], n_texts)
            stops = words.first[1:] + np.arange(1, b - a + 1)
            starts = np.concatenate([[0], stops[:-1]])
            found["n_tokens"].append(stops - starts)
            found["n_known"].append(np.add.reduceat((count > 0).astype(np.int64), starts))
            found["base_score"].append(np.add.reduceat(np.log10((count + 1) / (tokens + distinct + 1)), starts))
            found["within"].append(np.add.reduceat(within, starts))
            found["classes"] += [classes[i:j].tobytes() for i, j in zip(starts, stops)]
        classes = pa.array(found.pop("classes"), pa.binary())
        return pa.table({"id": table["id"], "learn": table["learn"]} | {k: np.concatenate(v) for k, v in found.items()} | {"classes": classes})

    kind = rows.schema["id"].dataType.simpleString()
    measures = "n_tokens long, n_known long, base_score double"
    texts = stored(with_answers(blocks, counts, COUNT, classify, f"id {kind}, learn boolean, {measures}, within double, classes binary"), "classes")
    shares = np.concatenate([frequent["count"], kinds, [n_texts]]) + 1.0
    model = fit(texts.where("learn"), Model.new(vocabulary, shares / shares.sum()), shares / shares.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, classes, before, sizes in read_classes(batch["classes"], end):
                part = batch.slice(a, b - a)
                logs = np.add.reduceat(model.log_probabilities(before, classes), np.cumsum(sizes) - sizes)
                scores = pa.array((logs + part["within"].to_numpy()) / np.log(10))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("id", "n_tokens", "n_known", "base_score")), scores], ["id", "n_tokens", "n_known", "base_score", "score"])

    scored = texts.mapInArrow(score, f"id {kind}, {measures}, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def summary(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Distinct training words; the VOCABULARY most frequent in order of their hashes; and the counts of other words.

    These are added up by class, then for words seen once.
    """
    top_word = np.dtype([("word", "<u8"), ("count", "<i8"), ("kind", "<i8")])

    def class_of(words: np.ndarray) -> np.ndarray:
        return np.where(words["count"] > 1, words["kind"], KINDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, totals, distinct = np.empty(0, top_word), np.zeros(KINDS + 1, np.int64), 0
        for batch in batches:
            for keys, facts in zip(batch["keys"], batch["facts"]):
                facts = np.frombuffer(facts.as_py(), COUNT)
                some = (facts["lead"] > 0) & (facts["count"] > 0)
                words = np.empty(int(some.sum()), top_word)
                words["word"], words["count"], words["kind"] = np.frombuffer(keys.as_py(), np.uint64)[some], facts["count"][some], facts["kind"][some]
                np.add.at(totals, class_of(words), words["count"])
                distinct += len(words)
                top = np.concatenate([top, words])
                top = top[np.lexsort([top["word"].view(np.int64), -top["count"]])[:VOCABULARY]]
        none = [None] * (KINDS + 1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*none, *top["word"].view(np.int64).tolist()], pa.int64()),
                pa.array([*totals.tolist(), *top["count"].tolist()], pa.int64()),
                pa.array([*range(KINDS + 1), *top["kind"].tolist()], pa.int64()),
                pa.array([distinct, *[0] * (KINDS + len(top))], pa.int64()),
            ],
            ["word", "count", "kind", "n"],
        )

    # Stored, as both results below need it.
    found = stored(counts.mapInArrow(run, "word long, count long, kind long, n long"), "frequent_words")
    kinds, distinct = np.zeros(KINDS + 1, np.int64), 0
    for r in found.where("word is null").groupBy("kind").agg(F.sum("count").alias("total"), F.sum("n").alias("n")).collect():
        kinds[r.kind] = r.total
        distinct += r.n
    top = found.where("word is not null").orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()
    frequent = np.array([(np.int64(r["word"]).view(np.uint64), r["count"], r["kind"]) for r in top], top_word)
    np.subtract.at(kinds, class_of(frequent), frequent["count"])
    return distinct, np.sort(frequent, order="word"), kinds


def fit(texts: DataFrame, model: Model, shares: np.ndarray) -> Model:
    """Train a copy of the model in each task on all its texts; average them by their tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw, squares, tokens = np.random.default_rng(11), [np.zeros_like(x) for x in model.parameters()], 0
        for batch in batches:
            for _, _, classes, before, _ in read_classes(batch["classes"], len(shares) - 1):
                model.train(before, classes, shares, draw, squares)
                tokens += len(classes)
        if tokens:
            values = np.concatenate([x.ravel() for x in model.parameters()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * tokens), pa.array(np.full(len(values), tokens))], ["place", "value", "tokens"])

    trained = texts.select("classes").mapInArrow(run, "place long, value double, tokens long").groupBy("place").agg(F.sum("value") / F.sum("tokens")).collect()
    if trained:
        values = np.array([v for _, v in sorted((r[0], r[1]) for r in trained)])
        at = 0
        for x in model.parameters():
            x[...] = values[at : at + x.size].reshape(x.shape)
            at += x.size
    return model


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; every seventh, by the checksum of its id, is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
