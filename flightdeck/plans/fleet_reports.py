"""Reports on single aircraft: maintenance visits, and where two utilization feeds disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.aggregates import rounded_sum


def maintenance_visits(fleet: DataFrame) -> DataFrame:
    """Each aircraft's maintenance visits, with their length, place and the flying done since the visit before.

    A visit is a run of reported days with maintenance; days without a report don't end it. Rows
    are reduced to one per aircraft and day first, so the windows order days, never raw rows.
    """
    serviced = F.col("operational_status") == "Maintenance"
    known = fleet.where("aircraft_key is not null and flight_date is not null")
    days = known.groupBy("aircraft_key", "flight_date").agg(
        F.coalesce(F.bool_or(serviced), F.lit(False)).alias("serviced"),
        F.collect_set(F.when(serviced, F.col("airport_code"))).alias("airports"),
        F.sum("completed_flight_count").alias("flights"),
        rounded_sum("block_hours", 6).alias("hours"),
    )
    in_order = Window.partitionBy("aircraft_key").orderBy("flight_date")
    begins = F.col("serviced") & ~F.coalesce(F.lag("serviced").over(in_order), F.lit(False))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("begun", F.sum("begins").over(in_order))
    # Days between two visits belong to the later one.
    visit = F.when(F.col("serviced"), F.col("begun")).otherwise(F.col("begun") + 1)
    day, before = F.when(F.col("serviced"), F.col("flight_date")), ~F.col("serviced")
    visits = numbered.groupBy("aircraft_key", visit.alias("visit")).agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(day).alias("maintenance_days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("airports")))).alias("airports"),
        F.coalesce(F.sum(F.when(before, F.col("flights"))), F.lit(0)).alias("flights_since"),
        F.coalesce(rounded_sum(F.when(before, F.col("hours")), 2), F.lit(0.0)).alias("block_hours_since"),
    )
    by_visit = Window.partitionBy("aircraft_key").orderBy("visit")
    found = visits.withColumn("previous_last_day", F.lag("last_day").over(by_visit)).withColumn("ended", F.lead("visit").over(by_visit).isNotNull())
    return found.where("maintenance_days > 0").select(
        "aircraft_key", "first_day", "last_day", "maintenance_days", "airports", "previous_last_day", "flights_since", "block_hours_since", "ended"
    )


COMPARED = ["airports", "statuses", "completed_flights", "block_hours"]


def reconcile_fleet_feeds(fleet: DataFrame, station: DataFrame) -> DataFrame:
    """Both staged utilization feeds side by side, aircraft by aircraft and day by day, and what differs.

    Both feeds go through one aggregation, in which NULL keys are equal, instead of a join.
    """
    columns = ["flight_date", "aircraft_key", "airport_code", "operational_status", "completed_flight_count", "block_hours"]
    rows = fleet.select(*columns, F.lit("fleet").alias("feed")).union(station.select(*columns, F.lit("station").alias("feed")))

    def of(feed: str, column: str) -> Column:
        return F.when(F.col("feed") == feed, F.col(column))

    sides = [
        value.alias(f"{feed}_{name}")
        for feed in ("fleet", "station")
        for name, value in {
            "rows": F.count_if(F.col("feed") == feed),
            "airports": F.array_sort(F.collect_set(of(feed, "airport_code"))),
            "statuses": F.array_sort(F.collect_set(of(feed, "operational_status"))),
            "completed_flights": F.sum(of(feed, "completed_flight_count")),
            "block_hours": rounded_sum(of(feed, "block_hours"), 2),
        }.items()
    ]
    paired = rows.groupBy("flight_date", "aircraft_key").agg(*sides)
    differing = F.array_compact(F.array(*(F.when(~F.col(f"fleet_{c}").eqNullSafe(F.col(f"station_{c}")), F.lit(c)) for c in COMPARED)))
    missing = F.when(F.col("station_rows") == 0, "only_fleet").when(F.col("fleet_rows") == 0, "only_station")
    finding = F.coalesce(missing, F.when(F.size(differing) > 0, "differ").otherwise("agree"))
    return paired.select(
        "flight_date", "aircraft_key", finding.alias("finding"),
        F.when(missing.isNull(), differing).otherwise(F.array().cast("array<string>")).alias("differences"),
        *(f"{feed}_{c}" for c in COMPARED for feed in ("fleet", "station")),
    )
