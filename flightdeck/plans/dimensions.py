"""Gold dimensions: calendar, seed projections, the type-2 aircraft dimension, and the
views that attach dimensions to facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import date_key, utc_midnight
from flightdeck.functions.keys import surrogate_key
from flightdeck.operators.joins import point_in_time_join, star_join
from flightdeck.operators.scd import backdate_first_version
from flightdeck.schemas import AIRCRAFT_COLUMNS, AIRPORTS, CARRIERS, DIM_DATE

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_END = dt.date(2031, 1, 1)  # excluded
# Epoch that every aircraft's first version is backdated to.
HISTORY_EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def epoch_micros(moment: dt.datetime = HISTORY_EPOCH) -> int:
    return round((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to ``end`` (excluded); Sunday is day 1 of the week."""
    days = spark.range((end - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    return days.select(
        "date_day",
        date_key("date_day").alias("date_key"),
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.dayofmonth("date_day").alias("day_of_month"),
        F.dayofweek("date_day").alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
    ).select(*DIM_DATE.fieldNames())


def dim_airport(airports: DataFrame) -> DataFrame:
    return airports.select(*AIRPORTS.fieldNames())


def dim_carrier(carriers: DataFrame) -> DataFrame:
    return carriers.select(*CARRIERS.fieldNames())


def dim_aircraft(aircraft: DataFrame) -> DataFrame:
    return aircraft.select(*AIRCRAFT_COLUMNS)


def dim_aircraft_scd2(history: DataFrame, epoch: int | None = None) -> DataFrame:
    """Version key from the original ``valid_from``, first versions backdated, current flag.

    The key is hashed before backdating, so it stays stable when the epoch changes.
    """
    keyed = history.withColumn("aircraft_scd_key", surrogate_key(history, "tail_number", "valid_from"))
    backdated = backdate_first_version(keyed, "tail_number", epoch_micros() if epoch is None else epoch)
    return backdated.select(
        "aircraft_scd_key", *AIRCRAFT_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def aircraft_version_at(fleet: DataFrame, versions: DataFrame) -> DataFrame:
    """Each staged aircraft-day with the aircraft version in force at 00:00 UTC that day."""
    rows = fleet.select("flight_date", "aircraft_key", "airport_code", "completed_flight_count").withColumn(
        "__moment", utc_midnight("flight_date")
    )
    picked = versions.select(
        F.col("tail_number").alias("__tail"),
        F.col("valid_from").alias("version_valid_from"),
        F.col("valid_to").alias("__valid_to"),
        "operator_airline",
        "status",
        "total_seat_capacity",
    )
    joined = point_in_time_join(
        rows, picked, "aircraft_key", "__tail", "__moment", "version_valid_from", "__valid_to"
    )
    return joined.select(
        "flight_date", "aircraft_key", "airport_code", "version_valid_from", "operator_airline", "status",
        "total_seat_capacity", "completed_flight_count",
    )


def retired_aircraft_activity(versioned_fleet: DataFrame) -> DataFrame:
    """Aircraft-days with completed flights while the listed status was Retired or Stored."""
    return versioned_fleet.where(
        (F.col("completed_flight_count") > 0) & F.col("status").isin("Retired", "Stored")
    ).select("flight_date", "aircraft_key", "airport_code", "status", "version_valid_from", "completed_flight_count")


def fleet_composition_history(states: DataFrame) -> DataFrame:
    """Aircraft and seats per operator and status at every snapshot; repeated rows count once."""
    group = ["taken_at", "operator_airline", "status"]
    per_tail = states.groupBy(*group, "tail_number").agg(F.max("total_seat_capacity").alias("seats"))
    return per_tail.groupBy(*group).agg(
        F.count(F.lit(1)).alias("aircraft_count"), F.sum(F.col("seats").cast("long")).alias("seat_capacity")
    )


def aircraft_change_log(history: DataFrame) -> DataFrame:
    """Every recorded change of status, operator or seat capacity, with old and new values."""
    previous = Window.partitionBy("tail_number").orderBy("valid_from")
    with_previous = history.select(
        "tail_number",
        F.col("valid_from").alias("changed_at"),
        F.lag("status").over(previous).alias("old_status"),
        F.col("status").alias("new_status"),
        F.lag("operator_airline").over(previous).alias("old_operator_airline"),
        F.col("operator_airline").alias("new_operator_airline"),
        F.lag("total_seat_capacity").over(previous).alias("old_seat_capacity"),
        F.col("total_seat_capacity").alias("new_seat_capacity"),
        F.row_number().over(previous).alias("__version"),
    )
    return with_previous.where(F.col("__version") > 1).drop("__version")


def weather_star_view(weather: DataFrame, airports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged weather with airport and calendar attributes attached."""
    place = ["airport_name", "city", "state", "country", "timezone"]
    day = ["month_name", "day_name", "is_weekend"]
    view = weather.withColumn("date_key", date_key("observation_date"))
    view = star_join(view, airports, "airport_code", "airport_code", {c: c for c in place})
    view = star_join(view, calendar, "observation_date", "date_day", {c: c for c in day})
    return view.select(
        "date_key", "observation_date", "airport_code", "avg_temp_c", "precipitation_mm", "avg_wind_speed_kmh",
        "visibility_km", "has_severe_weather", "season", *place, *day,
    )


def flight_star_view(flights: DataFrame, carriers: DataFrame, airports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged flights with carrier, both airport roles and calendar attributes attached."""
    view = flights.withColumn("date_key", date_key("flight_date"))
    view = star_join(view, carriers, "carrier_code", "carrier_code", {"carrier_name": "carrier_name"})
    view = star_join(
        view, airports, "origin_airport", "airport_code", {"airport_name": "origin_airport_name", "city": "origin_city"}
    )
    view = star_join(
        view, airports, "dest_airport", "airport_code", {"airport_name": "dest_airport_name", "city": "dest_city"}
    )
    view = star_join(view, calendar, "flight_date", "date_day", {"day_name": "day_name", "is_weekend": "is_weekend"})
    return view.select(
        "date_key", "flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport",
        "delay_category", "dep_delay_minutes", "carrier_name", "origin_airport_name", "origin_city",
        "dest_airport_name", "dest_city", "day_name", "is_weekend",
    )
