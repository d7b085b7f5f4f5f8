"""Reports on how delays spread through the network and how their published figures settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import date_key
from flightdeck.functions.aggregates import rounded_share
from flightdeck.functions.dates import utc_date


def _minutes(value: Column) -> Column:
    """Minutes of a delay as an exact decimal; an early flight has none."""
    return F.greatest(value, F.lit(0.0)).cast("decimal(18,6)")


def airport_delay_propagation(flights: DataFrame) -> DataFrame:
    """Per day and route, how much of the destination's arrival delay late departures explain.

    A flight explains the part of its arrival delay that it already had at departure. Origins
    are ranked within each day by the minutes they pass on. Cancelled flights and those without
    both delays as finite numbers, a date, an origin or a destination are left out.

    Flights are summed per route first, so the windows only see a day's routes.
    """
    known = [F.col(c).isNotNull() for c in ("flight_date", "origin_airport", "dest_airport")]
    finite = [F.abs(c) < float("inf") for c in ("dep_delay_minutes", "arr_delay_minutes")]  # false for NaN
    flown = flights.where(~F.coalesce("is_cancelled", F.lit(False)))
    for condition in [*known, *finite]:
        flown = flown.where(condition)
    routes = flown.groupBy("flight_date", "origin_airport", "dest_airport").agg(
        F.sum(_minutes(F.least("dep_delay_minutes", "arr_delay_minutes"))).alias("explained"),
        F.sum(_minutes(F.col("arr_delay_minutes"))).alias("late"),
    )
    into_dest = F.sum("late").over(Window.partitionBy("flight_date", "dest_airport"))
    from_origin = F.sum("explained").over(Window.partitionBy("flight_date", "origin_airport"))
    totals = routes.withColumn("dest_late", into_dest).withColumn("spread", F.round(from_origin, 1))
    by_spread = Window.partitionBy("flight_date").orderBy(F.desc("spread"), "origin_airport")
    # Whole millionths divide exactly as doubles; 1.9 and 51.2 would not.
    explained, dest_late = [(F.col(c) * 1_000_000).cast("double") for c in ("explained", "dest_late")]
    return totals.select(
        "flight_date", "origin_airport", "dest_airport",
        F.round("explained", 1).cast("double").alias("explained_minutes"),
        F.round("dest_late", 1).cast("double").alias("dest_late_minutes"),
        F.when(dest_late > 0, explained / dest_late * 100).alias("explained_pct"),
        F.col("spread").cast("double").alias("origin_spread_minutes"),
        F.dense_rank().over(by_spread).alias("origin_rank"),
    )


def delay_figure_revisions(flights_per_load: DataFrame) -> DataFrame:
    """How the delay figures of each date and origin changed from load to load.

    Takes one staged row per flight and load. Each load changes the counts of its date and
    origin by what its flights were before and are now, so running sums over these changes
    give the figures as they stood after every load, without staging any load twice.
    """
    flight = Window.partitionBy(
        "flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport"
    ).orderBy("_ingested_at")
    state = {
        "total_flights": F.lit(1),
        "cancelled_flights": F.coalesce(F.col("is_cancelled").cast("int"), F.lit(0)),
        "delayed_flights": F.col("delay_category").isin("minor_delay", "major_delay").cast("int"),
    }
    now = flights_per_load.select("*", *[value.alias(name) for name, value in state.items()])
    change = [(F.col(name) - F.lag(name, 1, 0).over(flight)).alias(name) for name in state]
    per_load = (
        now.select("flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport", "_ingested_at", *change)
        .groupBy("flight_date", "origin_airport", "_ingested_at")
        .agg(*[F.sum(name).alias(name) for name in state])
    )
    group = Window.partitionBy("flight_date", "origin_airport")
    loads = group.orderBy("_ingested_at")
    running = per_load.select(
        "flight_date", "origin_airport", "_ingested_at",
        F.row_number().over(loads).alias("revision"),
        *[F.sum(name).over(loads).alias(name) for name in state],
    ).withColumn("pct_flights_delayed", rounded_share(F.col("delayed_flights"), F.col("total_flights"), 1))
    final = F.max_by("pct_flights_delayed", "revision").over(group)
    return running.select(
        date_key("flight_date").alias("date_key"),
        F.col("origin_airport").alias("airport_code"),
        F.col("_ingested_at").alias("loaded_at"),
        "revision",
        F.date_diff(utc_date("_ingested_at"), "flight_date").alias("days_after"),
        "total_flights", "cancelled_flights", "pct_flights_delayed",
        F.round(F.col("pct_flights_delayed") - final, 1).alias("pct_off_final"),
    )
