"""Gold mart jobs over full builds of the three facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.jobs.staging import staged_fleet_days, staged_flights, staged_weather
from flightdeck.operators import checks
from flightdeck.plans import marts
from flightdeck.sources.storage import new_run_dir
from flightdeck.sources.tables import materialize


def daily_flight_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and origin airport: delayed share, counts and mean delays."""
    return marts.daily_flight_stats(staged_flights(spark, tables_dir))


def daily_fleet_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and airport: aircraft present, completed flights, heavy use, block hours."""
    return marts.daily_fleet_stats(staged_fleet_days(spark, tables_dir))


def daily_airport_conditions_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily airport mart as a lazy plan, without storing it."""
    return marts.daily_airport_conditions(
        staged_flights(spark, tables_dir), staged_weather(spark, tables_dir), staged_fleet_days(spark, tables_dir)
    )


def daily_airport_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the daily airport mart and check its keys; returns the stored mart."""
    run_dir = new_run_dir(spark, "mart_daily_airport_conditions")
    stored = materialize(daily_airport_conditions_plan(spark, tables_dir), f"{run_dir}/gold/mart_daily_airport_conditions")
    report = checks.row_rules_report(
        stored, "mart_daily_airport_conditions", [checks.not_null_rule("date_key"), checks.not_null_rule("airport_code")]
    )
    checks.gate(report, f"{run_dir}/checks")
    return stored
