"""Profiles of daily loads, and the figures in them that break with the loads before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flightdeck.schemas import LINEAGE

#: A load is held against so many loads before it, and judged once it has so many.
COMPARED_LOADS = 28
LEAST_LOADS = 7
FIGURES = ["row_count", "missing_pct", "level"]


def profile(feed: str, rows: DataFrame) -> DataFrame:
    """Each load's columns: its rows, the share of NULL or NaN, and a level.

    The level is the mean of a numeric column and the number of different texts of any other.
    Equal texts of a load are counted before they are compared, so no column needs all of its
    values in one place.
    """
    cells = []
    for field in rows.schema.fields:
        if field.name not in LINEAGE:
            numeric = isinstance(field.dataType, NumericType)
            number = F.col(field.name).cast("double") if numeric else F.lit(None).cast("double")
            text = F.lit(None).cast("string") if numeric else F.col(field.name).cast("string")
            cells.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(numeric).alias("numeric"), F.nanvl(number, F.lit(None)).alias("number"), text.alias("text")))
    apart = rows.select(F.col("_ingested_at").alias("loaded_at"), F.inline(F.array(*cells)))
    counted = apart.groupBy("loaded_at", "column_name", "numeric", "text").agg(
        F.count("*").alias("n"), F.count(F.coalesce(F.col("number").cast("string"), "text")).alias("present"), F.sum("number").alias("total")
    )
    present = F.sum("present")
    return counted.groupBy(F.lit(feed).alias("feed"), "loaded_at", "column_name", "numeric").agg(
        F.sum("n").alias("row_count"),
        ((F.sum("n") - present) * 100 / F.sum("n")).alias("missing_pct"),
        F.when(F.col("numeric"), F.try_divide(F.sum("total"), present)).otherwise(F.count("text").cast("double")).alias("level"),
    ).drop("numeric")


def feed_load_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """The profile of every load and column, with the figures that leave the range of the loads before by more than its width."""
    profiles = reduce(DataFrame.union, (profile(feed, rows) for feed, rows in feeds.items()))
    earlier = Window.partitionBy("feed", "column_name").orderBy("loaded_at").rowsBetween(-COMPARED_LOADS, -1)

    def breaks(figure: str) -> Column:
        low, high = F.min(figure).over(earlier), F.max(figure).over(earlier)
        width = high - low + 0.000001
        return F.when((F.col(figure) > high + width) | (F.col(figure) < low - width), F.lit(figure))

    judged = profiles.withColumn("loads", F.count("*").over(earlier)).withColumn("unusual", F.array_compact(F.array(*map(breaks, FIGURES))))
    unusual = F.when(F.col("loads") >= LEAST_LOADS, F.col("unusual")).otherwise(F.array().cast("array<string>"))
    return judged.select("feed", "loaded_at", "column_name", *FIGURES, unusual.alias("unusual"))
