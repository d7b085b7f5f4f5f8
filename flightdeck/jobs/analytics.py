"""Reporting jobs over Silver tables and the daily airport mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.jobs.marts import daily_airport_conditions_plan, daily_flight_stats
from flightdeck.jobs.staging import staged_fleet_days, staged_flights, staged_weather
from flightdeck.plans import analytics, delay_forecast, delay_reports, fleet_reports, load_drift, staging
from flightdeck.plans.regression import ols
from flightdeck.sources.storage import new_run_dir
from flightdeck.sources.tables import materialize, read_table

WEATHER_READINGS = ["avg_temp_c", "precipitation_mm", "avg_wind_speed_kmh", "visibility_km"]


def weather_vs_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation and major-delay rates on severe versus calm days, by season."""
    return analytics.weather_vs_delays(daily_airport_conditions_plan(spark, tables_dir))


def airport_month_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily airport mart rolled up to months."""
    return analytics.airport_month_conditions(daily_airport_conditions_plan(spark, tables_dir))


def mart_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows counted by which of the three feeds contributed."""
    return analytics.mart_feed_coverage(daily_airport_conditions_plan(spark, tables_dir))


def worst_delay_airports_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the three busy airports with the highest delayed share."""
    return analytics.worst_delay_airports_daily(daily_flight_stats(spark, tables_dir))


def delay_weather_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of the daily delayed percentage on the day's weather readings."""
    mart = daily_airport_conditions_plan(spark, tables_dir).select("pct_flights_delayed", *WEATHER_READINGS)
    stored = materialize(mart, f"{new_run_dir(spark, 'delay_weather_regression')}/readings")  # read twice
    return ols(stored, "pct_flights_delayed", WEATHER_READINGS)


def carrier_month_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time performance per carrier and month."""
    return analytics.carrier_month_performance(staged_flights(spark, tables_dir))


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay and cancellation profile of every route."""
    return analytics.route_delay_summary(staged_flights(spark, tables_dir))


def busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty routes with the most staged flights."""
    return analytics.busiest_routes(staged_flights(spark, tables_dir))


def route_week_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly delayed share per route and its change against the previous week."""
    return analytics.route_week_delay_trend(staged_flights(spark, tables_dir))


def fleet_month_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft and month: days, flights, hours, seat-kilometres and load factor."""
    return analytics.fleet_month_utilization(staged_fleet_days(spark, tables_dir))


def operator_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly load factor per operating airline of the current aircraft list."""
    return analytics.operator_load_factor(staged_fleet_days(spark, tables_dir), read_table(spark, tables_dir, "aircraft"))


def severe_weather_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport, cancellation rates on severe and calm days."""
    return analytics.severe_weather_cancellation_rate(staged_flights(spark, tables_dir), staged_weather(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after their business date each feed's rows are loaded."""
    return analytics.late_arrival_report(
        {
            "flights": (read_table(spark, tables_dir, "flight_rows"), "fl_date"),
            "weather": (read_table(spark, tables_dir, "weather_rows"), "obs_date"),
            "fleet": (read_table(spark, tables_dir, "fleet_days"), "fl_date"),
        }
    )


def flight_correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight keys loaded more than once, with load and version counts."""
    return analytics.flight_correction_audit(read_table(spark, tables_dir, "flight_rows"))


def approx_distinct_flights_per_origin_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flights per raw date and origin."""
    return analytics.approx_distinct_flights_per_origin_day(read_table(spark, tables_dir, "flight_rows"))


def approx_distinct_aircraft_per_airport_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct aircraft per airport and month."""
    return analytics.approx_distinct_aircraft_per_airport_month(read_table(spark, tables_dir, "fleet_days"))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay percentiles per origin and month."""
    return analytics.approx_delay_quantiles(staged_flights(spark, tables_dir))


def airport_delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and route, the arrival delay that late departures explain; origins ranked by it."""
    return delay_reports.airport_delay_propagation(staged_flights(spark, tables_dir))


def delay_figure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily delay figures of each airport as they stood after every load."""
    per_load = staging.stage_flights(read_table(spark, tables_dir, "flight_rows"), per_load=True)
    return delay_reports.delay_figure_revisions(per_load)


def maintenance_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aircraft's maintenance visits and the flying done between them."""
    return fleet_reports.maintenance_visits(staged_fleet_days(spark, tables_dir))


def reconcile_fleet_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both utilization feeds matched by aircraft and day, with what differs or is missing."""
    station = staging.stage_fleet_days(read_table(spark, tables_dir, "station_fleet_days"))
    return fleet_reports.reconcile_fleet_feeds(staged_fleet_days(spark, tables_dir), station)


def feed_load_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of every column of every daily load, with the figures that break with the loads before."""
    names = ["flight_rows", "flight_text_rows", "weather_rows", "fleet_days", "station_fleet_days"]
    return load_drift.feed_load_drift({name: read_table(spark, tables_dir, name) for name in names})


#: Flights from this day on are forecast from those before it.
FORECAST_FROM = "2026-12-01"


def predict_flight_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of a late departure for each flight from FORECAST_FROM on."""
    return delay_forecast.forecast_delays(staged_flights(spark, tables_dir), staged_weather(spark, tables_dir), FORECAST_FROM)
