"""Mixing a corpus to target weights by soft domain membership, in plain DataFrame operations.

A document need not belong to one domain: a classifier fitted on a labelled table gives each
document a posterior over the domains. The rates at which documents enter the mix are then the
solution of a least squares problem: nonnegative, with expected domain token totals that match
the targets. Projected gradient steps solve it. Each step is one sum over a narrow table of
token counts and posteriors; only one total for each domain comes back from it.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .graphs import stored

#: Words and their last letters are counted in so many buckets.
FEATURES = 1 << 14
ENDING = 2
#: The classifier learns from all texts of a domain or, if there are more, from about so many.
FIT_ROWS = 5000
MAX_STEPS = 50
#: Steps end when the misses of all domains, as a share of the mix, are below this or fall by less.
TOLERANCE = 1e-4

TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def with_features(rows: DataFrame) -> DataFrame:
    """Replace the column text by tokens, the number of its words, and features, hashed counts of words and endings.

    Endings tell languages apart where few labelled texts share words with those to be judged.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t\n\x0B\f\r]+"), "")
    rows = rows.withColumn("words", words).withColumn("tokens", F.size("words")).drop("text")
    rows = rows.withColumn("words", F.concat("words", F.transform("words", lambda x: F.right(x, F.lit(ENDING)))))
    return HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="features").transform(rows).drop("words")


def fit_domains(labelled: DataFrame, domains: list[str]) -> tuple[NaiveBayesModel | None, list[str]]:
    """Learn how often each feature stands in the texts of each domain; also return the domains that have texts.

    labelled has the columns domain and text; other domains and null ones are left out. Of a
    domain with over FIT_ROWS texts, the hash of a text decides whether it counts.
    """
    labelled = labelled.where(F.col("domain").isin(domains)).select("domain", "text")
    share, sizes = F.lit(1.0), {r["domain"]: r["n"] for r in labelled.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    for domain, n in sizes.items():
        share = F.when(F.col("domain") == domain, min(1.0, FIT_ROWS / n)).otherwise(share)
    known = [d for d in domains if d in sizes]
    if not known:
        return None, known
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    label = F.array_position(F.array(*map(F.lit, known)), F.col("domain")).cast("double") - 1
    return NaiveBayes().fit(with_features(sample).select(label.alias("label"), "features")), known


def with_posterior(rows: DataFrame, model: NaiveBayesModel | None, known: list[str], domains: list[str]) -> DataFrame:
    """Replace features by posterior (array<double>, in the order of domains); even without words.

    All domains count as equally likely beforehand. Every word testifies, so a few words leave a
    text between domains and a sentence or two settle it. Without any labelled text it is even.
    """
    even = F.array(*[F.lit(1 / len(domains))] * len(domains))
    if model is None:
        return rows.withColumn("posterior", even).drop("features")
    found = model.setPredictionCol("").setRawPredictionCol("").transform(rows).withColumn("found", vector_to_array("probability"))
    odds = F.array(*[F.col("found")[known.index(d)] / math.exp(model.pi[known.index(d)]) if d in known else F.lit(0.0) for d in domains])
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    posterior = F.when(F.col("tokens") > 0, F.transform("odds", lambda x: x / total)).otherwise(even)
    return found.withColumn("odds", odds).withColumn("posterior", posterior).drop("features", "probability", "found", "odds")


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text_col: str = "text", keep: list[str] | None = None, least: float = 0.0) -> DataFrame:
    """Find how often each document should enter a mix with the target share of tokens per domain.

    Returns row (a struct of the input columns, or those in keep), tokens (words of the text),
    posterior (array<double>, in the order of targets) and rate. Rates are at least least. With
    least = 0 the mix is as large as the corpus; otherwise it is as small as it can be without
    a domain falling below least times its size. A domain without any document is left out.
    Documents without words keep the rate that their posterior gives them. Labels are needed
    only in labelled (domain, text).
    """
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text_col).alias("text"))
    members = stored(with_posterior(with_features(rows), *fit_domains(labelled, list(targets)), list(targets)), "membership")
    return members.withColumn("rate", fit_rates(members, list(targets.values()), least))


def fit_rates(members: DataFrame, weights: list[float], least: float = 0.0) -> Column:
    """Solve for the rates; returns an expression of posterior.

    Minimises the squared misses of the domain totals, each over the domain's size, from a
    rate of 1 for all. A step takes from each rate the misses of its domains as its posterior
    shares them out, then lifts negative rates (those below least).
    """

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in members.agg(*[F.sum(F.col("tokens") * rate * F.col("posterior")[j]) for j in range(len(weights))]).first()]

    rate = F.lit(1.0)
    start = now = totals(rate)
    there = [w if s > 0 else 0.0 for w, s in zip(weights, start)]
    if not any(there):
        return rate
    size = max(least * s / w * sum(there) for s, w in zip(start, there) if w) if least else sum(start)
    wanted = [size * w / sum(there) for w in there]
    before = math.inf
    for _ in range(MAX_STEPS):
        misses = [(n - t) / s if s > 0 else 0.0 for n, t, s in zip(now, wanted, start)]
        missed = sum(abs(m) * s for m, s in zip(misses, start)) / size
        if missed <= TOLERANCE or before - missed <= TOLERANCE:
            break
        before = missed
        step = reduce(add, [F.col("posterior")[j] * F.lit(m) for j, m in enumerate(misses)])
        rate = F.greatest(F.lit(float(least)), rate - step)
        now = totals(rate)
    return rate


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate of every document in a mix with set shares of four languages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    mixed = mix_to_targets(docs, docs.select(F.col("lang").alias("domain"), "text"), TARGETS, keep=["doc_id"])
    shares = [F.col("posterior")[j].alias(f"is_{d}") for j, d in enumerate(TARGETS)]
    return mixed.select("row.doc_id", F.col("tokens").cast("long").alias("n_tokens"), *shares, "rate")
