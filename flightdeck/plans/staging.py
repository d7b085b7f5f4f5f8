"""Silver models: type, deduplicate and label each raw feed.

Each model is a pure ``DataFrame -> DataFrame`` function. The typed key columns are
derived first, then :func:`keep_latest` keeps one row per business key: the latest load
wins, and rows of one load are ranked by source file and then by every remaining raw
column in schema order (all descending, NULLs last), so the survivor never depends on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import delay_category, lenient_double, season, strict_date, utilization_level
from flightdeck.operators.dedup import keep_latest
from flightdeck.schemas import (
    FLEET_KEY,
    LINEAGE,
    STG_FLEET_COLUMNS,
    STG_FLIGHTS_COLUMNS,
    STG_WEATHER_COLUMNS,
    WEATHER_KEY,
)


def load_order(raw: DataFrame) -> list[str]:
    """Latest load first, then source file, then every other raw column in schema order."""
    return [*LINEAGE, *(c for c in raw.columns if c not in LINEAGE)]


def dedup_keys(key: list[str], per_load: bool) -> list[str]:
    """The business key, or the business key within each load when ``per_load``."""
    return [*key, "_ingested_at"] if per_load else key


def flight_raw_key() -> list[Column]:
    """The business key of a raw flight, part by part as in Silver."""
    return [strict_date("fl_date"), *map(F.col, ("op_carrier", "op_carrier_fl_num", "origin", "dest"))]


def _stage_flights(raw: DataFrame, flight_number, dep_delay, arr_delay, is_cancelled, per_load=False) -> DataFrame:
    # Only the parsed date is added before deduplication: the other key parts are the
    # raw columns themselves, so the shuffle carries each raw row once, and typing
    # happens after, on the surviving rows.
    dated = raw.withColumn("flight_date", strict_date("fl_date"))
    raw_key = ["flight_date", "op_carrier", "op_carrier_fl_num", "origin", "dest"]
    latest = keep_latest(dated, dedup_keys(raw_key, per_load), load_order(raw), counted=raw)
    typed = latest.select(
        "flight_date",
        F.col("op_carrier").alias("carrier_code"),
        flight_number.alias("flight_number"),
        F.col("origin").alias("origin_airport"),
        F.col("dest").alias("dest_airport"),
        dep_delay.alias("dep_delay_minutes"),
        arr_delay.alias("arr_delay_minutes"),
        is_cancelled.alias("is_cancelled"),
        *LINEAGE,
    )
    labelled = typed.withColumn(
        "delay_category", delay_category(F.col("is_cancelled"), F.col("dep_delay_minutes"))
    )
    return labelled.select(*STG_FLIGHTS_COLUMNS)


def stage_flights(raw: DataFrame, per_load: bool = False) -> DataFrame:
    """Silver flights from the typed raw feed: one row per flight, latest load wins.

    With ``per_load``, one row per flight and load: what each load alone would stage.
    """
    return _stage_flights(
        raw,
        flight_number=F.col("op_carrier_fl_num"),
        dep_delay=F.col("dep_delay"),
        arr_delay=F.col("arr_delay"),
        is_cancelled=F.col("cancelled") == 1,
        per_load=per_load,
    )


def stage_flights_text(raw: DataFrame, per_load: bool = False) -> DataFrame:
    """Silver flights from the all-text feed.

    Dates are parsed strictly after trimming (``2026-3-5`` is valid), delays leniently,
    the flight number stays text (``0123`` and ``123`` are different keys), and only the
    exact text ``1`` marks a cancellation.
    """
    return _stage_flights(
        raw,
        flight_number=F.col("op_carrier_fl_num"),
        dep_delay=lenient_double("dep_delay"),
        arr_delay=lenient_double("arr_delay"),
        is_cancelled=F.col("cancelled") == F.lit("1"),
        per_load=per_load,
    )


def stage_weather(raw: DataFrame, per_load: bool = False) -> DataFrame:
    """Silver weather: one row per observation date and airport, season attached.

    ``2026-3-5`` and ``2026-03-05`` are the same date, so such rows compete for one key.
    """
    dated = raw.withColumn("observation_date", strict_date("obs_date"))
    latest = keep_latest(dated, dedup_keys(WEATHER_KEY, per_load), load_order(raw), counted=raw)
    return (
        latest.withColumn("has_severe_weather", F.col("has_severe_weather") == 1)
        .withColumn("season", season(F.col("observation_date")))
        .select(*STG_WEATHER_COLUMNS)
    )


def stage_fleet_days(raw: DataFrame, per_load: bool = False) -> DataFrame:
    """Silver utilization: one row per date, aircraft and airport, utilization level attached."""
    dated = raw.withColumn("flight_date", strict_date("fl_date"))
    latest = keep_latest(dated, dedup_keys(FLEET_KEY, per_load), load_order(raw), counted=raw)
    return (
        latest.withColumn("is_scheduled_day", F.col("is_scheduled_day") == 1)
        .withColumn(
            "utilization_level",
            utilization_level(
                F.col("operational_status"), F.col("is_scheduled_day"), F.col("completed_flight_count")
            ),
        )
        .select(*STG_FLEET_COLUMNS)
    )
