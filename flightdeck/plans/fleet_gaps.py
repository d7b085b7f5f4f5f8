"""Aircraft that go missing from a utilization feed while the aircraft list has them in service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import strict_date
from flightdeck.functions.dates import utc_date, utc_midnight

MIN_GAP_DAYS = 3
OPEN_END = "9999-12-31"


def _first_day_from(moment: Column) -> Column:
    """The first day that starts at or after a moment (UTC)."""
    day = utc_date(moment)
    return F.when(utc_midnight(day) < moment, F.date_add(day, 1)).otherwise(day)


def active_spells(versions: DataFrame) -> DataFrame:
    """Unbroken runs of days that an aircraft starts as Active: aircraft_key, active_from, active_to.

    A change of operator or seats alone does not end a spell.
    """
    days = versions.where(F.col("status") == "Active").select(
        F.col("tail_number").alias("aircraft_key"),
        _first_day_from(F.col("valid_from")).alias("first"),
        F.coalesce(F.date_sub(_first_day_from(F.col("valid_to")), 1), F.lit(OPEN_END).cast("date")).alias("last"),
    ).where("first <= last")
    in_order = Window.partitionBy("aircraft_key").orderBy("first")
    starts = F.coalesce(F.col("first") > F.date_add(F.lag("last").over(in_order), 1), F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(in_order))
    return numbered.groupBy("aircraft_key", "spell").agg(
        F.min("first").alias("active_from"), F.max("last").alias("active_to")
    ).drop("spell")


def aircraft_utilization_gaps(feeds: dict[str, DataFrame], versions: DataFrame) -> DataFrame:
    """Runs of at least three days on which an Active aircraft has no row in a feed.

    Each feed counts by itself, from the aircraft's first day in it to the feed's latest day.
    Gaps are intersected with active spells as ranges, so no row is made for a silent day.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("feed"), "aircraft_key", strict_date("fl_date").alias("day")) for name, df in feeds.items()
    ])
    present = rows.where(F.col("aircraft_key").isNotNull() & F.col("day").isNotNull()).distinct()
    latest = present.groupBy("feed").agg(F.max("day").alias("latest"))  # one row for each feed
    in_order = Window.partitionBy("feed", "aircraft_key").orderBy("day")
    silent = (
        present.withColumn("next_seen", F.lead("day").over(in_order))
        .join(F.broadcast(latest), "feed")
        .withColumn("silent_to", F.coalesce(F.date_sub("next_seen", 1), "latest"))
        .where(F.date_diff("silent_to", "day") >= MIN_GAP_DAYS)
    )
    gaps = silent.join(active_spells(versions), "aircraft_key").select(
        "feed", "aircraft_key",
        F.greatest(F.date_add("day", 1), "active_from").alias("gap_start"),
        F.least("silent_to", "active_to").alias("gap_end"),
        F.col("day").alias("last_seen"), "next_seen",
    )
    return gaps.withColumn("gap_days", F.date_diff("gap_end", "gap_start") + 1).where(F.col("gap_days") >= MIN_GAP_DAYS).select(
        "feed", "aircraft_key", "gap_start", "gap_end", "gap_days", "last_seen", "next_seen"
    )
