"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus in five stages.

Each stage takes the documents that the one before it kept, as a DataFrame read back from Parquet,
and returns those that it keeps itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.bpe import encode_and_decode
from flightdeck.llm.mixing import TARGETS, mix_to_targets
from flightdeck.llm.near_duplicates import near_duplicates
from flightdeck.llm.quality_rules import judge_quality
from flightdeck.llm.substring_dedup import remove_repeats
from flightdeck.sources.storage import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    return judge_quality(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; of repeated rows, one stays.

    A row without an id stays if no document with an id has the same shingles.
    """
    groups = near_duplicates(docs.select("doc_id", "text"))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go."""
    cut = remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    others = [F.col(f"others.{c}") for c in ("lang", "source")]
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("others.n_chars"))
    return cut.select("doc_id", F.col("kept").alias("text"), *others, n_chars.alias("n_chars"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their target shares of words.

    No document is lost: each enters at least once. A rate of 1.4 is one copy, and a second one
    for four in ten documents, chosen by a hash of the document.
    """
    mixed = mix_to_targets(docs, docs.select(F.col("lang").alias("domain"), "text"), TARGETS, least=1.0)
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1_000_000)) / 1_000_000
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.floor(F.col("rate") + draw).cast("int")))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, lang, source, n_tokens and ids."""
    encoded = encode_and_decode(docs, keep=["doc_id", "lang", "source"])
    return encoded.select("row.*", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_languages),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
