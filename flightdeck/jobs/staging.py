"""Silver jobs: stage each raw feed, replace the Silver table, and check it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import checks
from flightdeck.plans import quality, staging
from flightdeck.schemas import FLEET_KEY, FLIGHT_KEY, FLIGHT_RAW_KEY, WEATHER_KEY
from flightdeck.sources.storage import new_run_dir
from flightdeck.sources.tables import materialize, read_table


def staged_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_flights(read_table(spark, tables_dir, "flight_rows"))


def staged_flights_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_flights_text(read_table(spark, tables_dir, "flight_text_rows"))


def staged_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_weather(read_table(spark, tables_dir, "weather_rows"))


def staged_fleet_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_fleet_days(read_table(spark, tables_dir, "fleet_days"))


def _replace_and_check(spark, name, raw, stage, key, not_null, raw_key) -> DataFrame:
    """Replace the Silver table, then check it; a repeated key stops before Gold."""
    run_dir = new_run_dir(spark, name)
    stored = materialize(stage(raw), f"{run_dir}/silver/{name}")
    report = checks.union_reports(quality.silver_checks(name, stored, key, not_null, raw, raw_key))
    checks.gate(report, f"{run_dir}/checks")
    return stored


FLIGHT_NOT_NULL = ["flight_date", "carrier_code", "origin_airport", "dest_airport"]


def stage_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace Silver flights from the typed raw feed and check its keys."""
    raw = read_table(spark, tables_dir, "flight_rows")
    return _replace_and_check(
        spark, "stg_flights", raw, staging.stage_flights, FLIGHT_KEY, FLIGHT_NOT_NULL, FLIGHT_RAW_KEY
    )


def stage_flights_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace Silver flights from the all-text raw feed and check its keys."""
    raw = read_table(spark, tables_dir, "flight_text_rows")
    return _replace_and_check(
        spark, "stg_flights_text", raw, staging.stage_flights_text, FLIGHT_KEY, FLIGHT_NOT_NULL, FLIGHT_RAW_KEY
    )


def stage_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace Silver weather and check its keys."""
    raw = read_table(spark, tables_dir, "weather_rows")
    return _replace_and_check(
        spark, "stg_weather", raw, staging.stage_weather, WEATHER_KEY, ["observation_date", "airport_code"],
        ["obs_date", "airport_code"],
    )


def stage_fleet_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace Silver utilization and check its keys."""
    raw = read_table(spark, tables_dir, "fleet_days")
    return _replace_and_check(
        spark, "stg_aircraft_utilization", raw, staging.stage_fleet_days, FLEET_KEY, ["flight_date", "aircraft_key"],
        ["fl_date", "aircraft_key", "airport_code"],
    )
