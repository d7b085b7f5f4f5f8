"""Language model, toxicity and mixing: exact counts where they exist, held-out accuracy elsewhere."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm.lm_scoring import Model, score_texts, text_scores
from flightdeck.llm.mixing import TARGETS, fit_rates, mix_to_targets
from flightdeck.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores
from tests.conftest import ODD, SF, TEST_DATA_DIR


def lower_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("tables", [SF, ODD])
def test_text_scores(spark, tables):
    texts = {r.doc_id: [*lower_words(r.text), None] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, words in texts.items() if not held[i] for w in words)
    n, v = sum(counts.values()), len(counts)
    gain = 0
    for r in text_scores(spark, tables).collect():
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 0


def test_model_is_normalised():
    shares = np.array([0.4, 0.3, 0.2, 0.1])
    model = Model.new(np.arange(2, dtype=np.uint64), shares)
    before = np.tile([[0, 1, 2, 3]], (4, 1))
    assert math.isclose(np.exp(model.log_probabilities(before, np.arange(4))).sum(), 1, rel_tol=1e-5)


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, True), (1, "a b", None), (None, "a c", True)], "doc_id long, text string, learn boolean")
    got = {(r.doc_id, r.n_tokens, r.n_known) for r in score_texts(docs, F.col("learn")).collect()}
    assert got == {(1, 1, 1), (1, 3, 2), (None, 3, 3)}
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    assert score_texts(docs, F.lit(False)).where("score < 0").count() == 3


def test_words_outside_the_most_frequent_are_predicted_from_their_context(spark):
    pick = random.Random(8)
    subjects = {s: [f"{s}{i}" for i in range(400)] for s in ("sea", "kitchen")}
    texts = [" ".join(pick.choices(words, k=80)) for words in subjects.values() for _ in range(300)]
    texts += [" ".join(f"common{i}" for i in range(300))] * 200  # these fill the list of the most frequent words
    sea, kitchen = (pick.sample(words, 40) for words in subjects.values())
    one_by_one = " ".join(x for pair in zip(sea, kitchen) for x in pair)
    rows = [(i, text, True) for i, text in enumerate(texts)] + [(-1, " ".join(sea + kitchen), False), (-2, one_by_one, False)]
    score = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).where("doc_id < 0").collect()}
    assert math.isclose(score[-1].base_score, score[-2].base_score)
    assert score[-1].score > score[-2].score + 10


def test_toxicity_of_held_out_texts(spark):
    tables = f"{TEST_DATA_DIR}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] / (right[1, 1] + right.get((1, 0), 0)) > 0.85
    assert right.get((0, 1), 0) <= 0.01 * right[0, 0]


def test_toxicity_without_labels_and_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you idiot, you MORON"), (4, "a quiet day")], "score int, text string")
    fitted = fit_toxicity(docs.selectExpr("text", "cast(null as int) as toxic"))
    got = {r.row.score: r.score for r in score_toxicity(docs, fitted).collect()}
    assert got[3] > 0.7 > 0.3 > got[1] == got[2] == got[4]


def test_mix_meets_targets(spark):
    german, english = "der schöne große Fluß und die Äpfel zwischen den Bäumen ", "the quick brown fox was with the other which they had "
    rows = [(i, (german if i % 4 == 0 else english) * (1 + i % 7), "de" if i % 4 == 0 else "en") for i in range(80)]
    rows += [(200, None, "en"), (201, "", None), (202, "1 2 3", "xx"), (7, english, "en")]
    docs = spark.createDataFrame(rows, "rate int, text string, lang string")
    mixed = mix_to_targets(docs, docs.withColumnRenamed("lang", "domain"), {"en": 0.5, "de": 0.5})
    totals = mixed.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[j]) for j in (0, 1)]).first()
    assert totals[1] == pytest.approx(totals[0] / 2, rel=1e-3) and totals[2] == pytest.approx(totals[0] / 2, rel=1e-3)
    assert mixed.where("rate < 0").count() == 0 and mixed.count() == len(rows)
    whole = mix_to_targets(docs, docs.withColumnRenamed("lang", "domain"), {"en": 0.5, "de": 0.5}, least=1.0)
    assert whole.agg(F.min("rate")).first()[0] >= 1
    assert mix_to_targets(docs.limit(0), docs.limit(0).withColumnRenamed("lang", "domain"), {"en": 1.0}).collect() == []


SENTENCES = {
    "en": [
        "The river was high after the rain, and nobody could cross the old bridge before noon.",
        "She put the letter back in the drawer and went out to look for her brother.",
        "Most of the houses in this street were built by the same family of masons.",
        "We should have left earlier, because the last train does not wait for anyone.",
        "A good cook knows that the sauce needs time and that the fire must stay low.",
        "They talked about the harvest, the price of wool and the weather of the coming week.",
    ],
    "de": [
        "Der Fluss stand nach dem Regen hoch, und niemand kam vor Mittag über die alte Brücke.",
        "Sie legte den Brief in die Schublade und ging hinaus, um ihren Bruder zu suchen.",
        "Die meisten Häuser in dieser Straße wurden von derselben Familie gebaut.",
        "Wir hätten früher gehen sollen, denn der letzte Zug wartet auf keinen.",
        "Ein guter Koch weiß, dass die Soße Zeit braucht und das Feuer klein bleiben muss.",
        "Sie sprachen über die Ernte, den Preis der Wolle und das Wetter der nächsten Woche.",
    ],
    "fr": [
        "La rivière était haute après la pluie et personne ne put passer le vieux pont avant midi.",
        "Elle remit la lettre dans le tiroir et sortit pour chercher son frère.",
        "La plupart des maisons de cette rue ont été bâties par la même famille.",
        "Nous aurions dû partir plus tôt, car le dernier train n'attend personne.",
        "Un bon cuisinier sait que la sauce demande du temps et que le feu doit rester doux.",
        "Ils parlaient de la récolte, du prix de la laine et du temps de la semaine prochaine.",
    ],
    "es": [
        "El río estaba alto después de la lluvia y nadie pudo cruzar el viejo puente antes del mediodía.",
        "Ella guardó la carta en el cajón y salió a buscar a su hermano.",
        "La mayoría de las casas de esta calle fueron construidas por la misma familia.",
        "Deberíamos haber salido antes, porque el último tren no espera a nadie.",
        "Un buen cocinero sabe que la salsa necesita tiempo y que el fuego debe ser lento.",
        "Hablaban de la cosecha, del precio de la lana y del tiempo de la semana que viene.",
    ],
}


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mix_of_natural_sentences_meets_targets_by_true_language(spark, least):
    sizes = {"en": 61, "de": 15, "fr": 13, "es": 11}
    # The classifier learns from other sentences than those it judges.
    labelled = spark.createDataFrame([(d, x) for d, some in SENTENCES.items() for x in some[::2]], "domain string, text string")
    docs = spark.createDataFrame([(d, " ".join((SENTENCES[d][1::2] * 2)[i % 3 : i % 3 + 2])) for d, n in sizes.items() for i in range(n)], "lang string, text string")
    mixed = mix_to_targets(docs, labelled, TARGETS, least=least)
    words = {r.lang: r.n for r in mixed.groupBy("row.lang").agg(F.sum(F.col("tokens") * F.col("rate")).alias("n")).collect()}
    assert {d: n / sum(words.values()) for d, n in words.items()} == pytest.approx(TARGETS, abs=0.02)


SUBJECTS = {
    "en": "the river boat crossed under a bridge while people watched from their windows and waited for dinner".split(),
    "ru": "река лодка прошла под мостом пока люди смотрели из окон своих домов и ждали ужина вечером".split(),
    "cooking": "stir the onion butter flour salt pan oven dough simmer garlic until the sauce is thick and brown".split(),
    "sailing": "hoist the sail rope mast keel wind harbour anchor tide reef until the boat is steady and fast".split(),
}


@pytest.mark.parametrize("domains", [("en", "ru"), ("cooking", "sailing")])
def test_mix_of_scripts_and_of_subjects_meets_targets_by_true_label(spark, domains):
    pick = random.Random(6)
    text = lambda d: " ".join(pick.choices(SUBJECTS[d], k=40))
    labelled = spark.createDataFrame([(d, text(d)) for d in domains for _ in range(20)], "domain string, text string")
    docs = spark.createDataFrame([(d, text(d)) for d, n in zip(domains, (60, 20)) for _ in range(n)], "label string, text string")
    mixed = mix_to_targets(docs, labelled, dict.fromkeys(domains, 0.5))
    words = {r.label: r.n for r in mixed.groupBy("row.label").agg(F.sum(F.col("tokens") * F.col("rate")).alias("n")).collect()}
    assert words[domains[0]] / sum(words.values()) == pytest.approx(0.5, abs=0.01)


def test_rates_reach_what_a_plain_solver_reaches(spark):
    draw = np.random.default_rng(3)
    posterior, tokens = draw.dirichlet([0.6, 0.4, 0.3], 200), draw.integers(1, 300, 200)
    weights = np.array([0.2, 0.3, 0.5])
    members = spark.createDataFrame([(int(n), [float(x) for x in p]) for n, p in zip(tokens, posterior)], "tokens int, posterior array<double>")
    rates = np.array([r.rate for r in members.withColumn("rate", fit_rates(members, list(weights))).collect()])
    shares = lambda x: (tokens * x) @ posterior / tokens.sum()
    plain = np.ones(200)
    for _ in range(20000):  # projected gradient on the same squared misses, one rate for each text
        misses = (shares(plain) - weights) / shares(np.ones(200))
        plain = np.maximum(0, plain - 0.5 * posterior @ misses)
    assert rates.min() >= 0
    assert np.abs(shares(rates) - weights).sum() <= np.abs(shares(plain) - weights).sum() + 1e-3


def test_mix_without_labelled_texts_is_even(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    mixed = mix_to_targets(docs, docs.selectExpr("'other' as domain", "text"), {"x": 0.5, "y": 0.5}).collect()
    assert [(r.posterior, r.rate) for r in mixed] == [([0.5, 0.5], 1.0)] * 2
