"""Order-sensitive document fingerprints (Order MinHash) in plain DataFrame operations.

A text is cut into units: words with the white space after them, and single characters where a text
runs on without white space, as in Chinese or Thai. So an edit never shifts the units after it.
Every run of three units is a k-mer, hashed together with its occurrence number, so a frequent k-mer
counts as often as it occurs. The k-mers with the least hashes are selected, put back into text
order, and each three neighbours of that selection are hashed to one mark. Two texts share marks where they hold the
same passages in the same order, so the share of common marks falls with the edit distance,
also where an edit only moves text about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A word of up to 16 characters, a character of a longer run, or leading white space.
UNIT = r"(?<!\S)\S{1,16}+(?!\S)\s*|\S\s*|\s+"
K = 3
#: Selected k-mers of a text.
SELECTED = 96
#: Neighbours in a mark.
TUPLE = 3

#: Rows in a range of ids, on average, and the most ranges.
RANGE_ROWS = 4096
MOST_RANGES = 100_000


def with_marks(rows: DataFrame, text: str, marks: str) -> DataFrame:
    """Add the column marks (array<int>), the marks of the column text in text order.

    A text shorter than a k-mer is one k-mer, and a selection shorter than a tuple is one
    tuple. An empty or null text has no marks. Equal texts have equal marks.
    """
    units = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(UNIT), F.lit(0))
    hashed = F.transform(units, lambda unit: F.xxhash64(unit))
    rows = rows.withColumn("_units", hashed)
    kmers = F.transform(
        F.col("_units"),
        lambda unit, i: F.struct(F.xxhash64(unit, *[F.get("_units", i + j) for j in range(1, K)]).alias("hash"), i.alias("at")),
    )
    whole = F.slice(kmers, 1, F.greatest(F.size("_units") - (K - 1), F.lit(1)))
    rows = rows.withColumn("_kmers", F.sort_array(whole)).drop("_units")
    repeats = F.size(F.array_distinct("_kmers.hash")) < F.size("_kmers")
    rows = rows.withColumn("_least", F.slice(F.when(repeats, F.sort_array(numbered("_kmers"))).otherwise(F.col("_kmers")), 1, SELECTED)).drop("_kmers")
    placed = F.transform("_least", lambda kmer: F.struct(kmer["at"].alias("at"), kmer["hash"].alias("hash")))
    rows = rows.withColumn("_ordered", F.sort_array(placed)["hash"]).drop("_least")
    tuples = F.transform(F.col("_ordered"), lambda kmer, i: F.hash(kmer, *[F.get("_ordered", i + j) for j in range(1, TUPLE)]))
    return rows.withColumn(marks, F.slice(tuples, 1, F.greatest(F.size("_ordered") - (TUPLE - 1), F.lit(1)))).drop("_ordered")


def numbered(kmers: str) -> Column:
    """Hash each repeat in the sorted k-mers together with the number of its equals before it.

    Equals stand together, by place, so halving steps find how far back they reach.
    """
    bits = F.ceil(F.log2(F.size(kmers) + 1)).cast("int")
    steps = F.slice(F.lit([1 << i for i in reversed(range(31))]), -bits, bits)

    def equal(kmer: Column, at: Column) -> Column:
        return F.get(kmers, at)["hash"] == kmer["hash"]

    def number(kmer: Column, i: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda back, step: F.when(equal(kmer, i - back - step), back + step).otherwise(back))

    def rehashed(kmer: Column, i: Column) -> Column:
        return F.when(equal(kmer, i - 1), F.xxhash64(kmer["hash"], number(kmer, i))).otherwise(kmer["hash"])

    return F.transform(kmers, lambda kmer, i: F.struct(rehashed(kmer, i).alias("hash"), kmer["at"].alias("at")))


def likeness(a: str, b: str) -> Column:
    """The share of common marks, from 0 to 1; two texts without marks are alike."""
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most <= 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(marks: str) -> Column:
    """Marks as a string, eight hexadecimal digits each."""
    return F.array_join(F.transform(marks, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return row (a struct of all input columns) and fingerprint, so that no names can clash."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return with_marks(rows, "text", "marks").select("row", as_text("marks").alias("fingerprint"))


def beside_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next, a struct of the given columns of the row with the next smaller id (for the smallest: of the greatest).

    The ids are cut into ranges of even row counts. Each range also gets a copy of the first
    row of the range after it, so no task needs all rows in order. Rows whose ids are equal or
    null follow one another in the order of the columns; null ids come last.
    """
    n = min(docs.count() // RANGE_ROWS, MOST_RANGES)
    cuts = docs.agg(F.percentile_approx("id", [i / (n + 1) for i in range(1, n + 1)], 10 * n)).first()[0] if n else []
    placed = docs.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(number_below(sorted(set(cuts or [])), F.col("id"))))
    tops = placed.groupBy("range").agg(F.max("id").alias("top"))
    by_range = Window.orderBy("range")
    first = F.first("range").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    tops = tops.select("range", "top", F.coalesce(F.lead("range").over(by_range), first).alias("to"))
    # One row for each range, so at most MOST_RANGES + 2.
    guests = placed.join(F.broadcast(tops), placed["id"].eqNullSafe(tops["top"]) & (placed["range"] == tops["range"]))
    guests = guests.select(*[placed[c] for c in docs.columns], F.col("to").alias("range"), F.lit(True).alias("guest"))
    both = placed.withColumn("guest", F.lit(False)).unionByName(guests)
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("id"), *columns)
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not guest").drop("guest", "range")


def number_below(cuts: list[int], value: Column) -> Column:
    """How many of the ascending cuts are below value, found by halving steps."""
    if not cuts:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    ordered = F.lit(cuts)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(ordered, at + step - 1) < value, at + step).otherwise(at))


def edit_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy and to that of the next document.

    The edited copy has its last third replaced by the beginning of the next document, in
    descending order of id.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    marked = beside_next(with_marks(docs, "text", "marks"), ["text", "marks"])
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"), F.substring(F.col("next.text"), F.lit(1), third))
    marked = with_marks(marked.withColumn("edited", edited), "edited", "edited_marks").withColumn("next_marks", F.col("next.marks"))
    return marked.select(
        F.col("id").alias("doc_id"),
        length.cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text("marks").alias("fingerprint"),
        as_text("edited_marks").alias("edited_fingerprint"),
        likeness("marks", "edited_marks").alias("near_edited"),
        likeness("marks", "next_marks").alias("near_next"),
    )
