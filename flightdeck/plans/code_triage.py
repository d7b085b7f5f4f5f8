"""Codes that the feeds use but the reference lists lack: triage by likely intended code, and mending."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unmatched_code_triage(
    feeds: dict[str, tuple[DataFrame, dict[str, str]]], lists: dict[str, tuple[DataFrame, str]]
) -> DataFrame:
    """One row per list and unlisted code, with how often, where and when it was used.

    ``feeds`` gives each feed's rows and the list that each of its code columns refers to;
    ``lists`` gives each list's rows and code column. The likely code is a listed one that
    differs only in letter case or outer spaces. Uses are counted before any join.
    """
    uses = reduce(DataFrame.unionByName, [
        rows.select(
            F.lit(feed).alias("feed"), "_ingested_at",
            F.inline(F.array(*[F.struct(F.lit(name).alias("list_name"), F.col(c).alias("code")) for c, name in columns.items()])),
        )
        for feed, (rows, columns) in feeds.items()
    ])
    listed = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("list_name"), F.col(column).alias("code")) for name, (rows, column) in lists.items()
    ])
    plain = F.lower(F.trim("code")).alias("plain")
    likely = listed.groupBy("list_name", plain).agg(F.min("code").alias("likely_code"))
    used = uses.where(F.col("code").isNotNull()).groupBy("list_name", "code").agg(
        F.count("*").alias("use_count"),
        F.sort_array(F.collect_set("feed")).alias("feeds"),
        F.min("_ingested_at").alias("first_loaded_at"),
        F.max("_ingested_at").alias("last_loaded_at"),
    )
    unlisted = used.join(listed, ["list_name", "code"], "left_anti")
    return unlisted.withColumn("plain", plain).join(likely, ["list_name", "plain"], "left").drop("plain")


def mend_codes(rows: DataFrame, columns: dict[str, str], triage: DataFrame) -> DataFrame:
    """Replace each unlisted code by its likely code, where it has one; nothing else changes.

    ``columns`` names the list that each code column refers to. Mended codes are listed, so
    mending again changes nothing.
    """
    order = rows.columns
    for column, name in columns.items():
        known = triage.where((F.col("list_name") == name) & F.col("likely_code").isNotNull())
        rows = rows.join(known.select(F.col("code").alias(column), "likely_code"), column, "left")
        rows = rows.withColumn(column, F.coalesce("likely_code", column)).drop("likely_code")
    return rows.select(*order)


def mended_keys(feed: str, staged: DataFrame, key: list[str], columns: dict[str, str], triage: DataFrame) -> DataFrame:
    """Staged rows of a feed whose key holds a mended code: the old key, the new one, and whether another row shares that."""
    before = F.array(*(F.col(c).cast("string") for c in key))
    rows = mend_codes(staged.select(*key, before.alias("before")), columns, triage)
    rows = rows.select("before", F.array(*(F.col(c).cast("string") for c in key)).alias("new_key"))
    # Few rows share a key after mending, as no two shared it before.
    shared = rows.withColumn("merged", F.count("*").over(Window.partitionBy("new_key")) > 1).where("not (before <=> new_key)")
    old = [F.get("before", F.lit(i)).alias(f"key_{i + 1}") for i in range(5)]
    return shared.select(F.lit(feed).alias("feed"), *old, "new_key", "merged")
