"""Hand-worked rows: labels, the mart, incremental weather, capacity, calendar, freshness."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import dimensions, facts, quality, staging
from flightdeck.plans.facts import WEATHER_FACT
from flightdeck.operators import checks
from flightdeck.sources.storage import new_run_dir
from tests import golden


def test_delay_categories(spark):
    staged = staging.stage_flights(golden.flights(spark))
    got = {r["flight_number"]: (r["delay_category"], r["dep_delay_minutes"]) for r in staged.collect()}
    assert got == {
        100: ("on_time", 15.0),  # the later load wins
        101: ("minor_delay", 15.5),
        102: ("minor_delay", 60.0),
        103: ("major_delay", 60.5),
        104: ("cancelled", None),
        105: ("unknown", None),
        106: ("on_time", -3.0),
    }


def test_utilization_levels(spark):
    staged = staging.stage_fleet_days(golden.fleet(spark))
    got = {r["aircraft_key"]: r["utilization_level"] for r in staged.collect()}
    assert got == {"AC1": "heavy_use", "AC2": "grounded", "AC3": "idle", "AC4": "light_use", "AC5": "light_use"}


def test_incremental_weather_drops_late_rows_and_corrections(spark):
    raw = golden.weather(spark)
    table = WEATHER_FACT.table(spark, new_run_dir(spark, "test_weather_fact"))
    facts.merge_into_fact(WEATHER_FACT, table, staging.stage_weather(raw.where(F.col("_ingested_at") == golden.T1)))
    facts.merge_into_fact(WEATHER_FACT, table, staging.stage_weather(raw))
    fact = facts.read_fact(WEATHER_FACT, table)
    temps = {r["airport_code"]: r["avg_temp_c"] for r in fact.collect()}
    assert temps == {"JFK": 25.0, "DEN": 18.0, "MIA": 30.0}
    key = ["observation_date", "airport_code"]
    missing = checks.check_no_missing_keys(fact, staging.stage_weather(raw), key, key)
    assert [tuple(r) for r in missing.collect()] == [("2026-08-19", "SFO")]


def test_capacity_metrics(spark):
    row = quality.recompute_capacity_metrics(golden.fleet(spark)).where("aircraft_key = 'AC1'").first()
    assert (row["offered_seats"], row["expected_block_hours"], row["expected_ask"], row["expected_rpk"]) == (
        540, 7.5, 1944000, 1458000,
    )
    assert row["capacity_mismatch"] is False


def test_calendar(spark):
    calendar = dimensions.dim_date(spark)
    assert calendar.count() == 1826
    first = calendar.where("date_day = DATE'2026-01-01'").first()
    assert (first["day_name"], first["day_of_week"], first["is_weekend"]) == ("Thursday", 5, False)
    assert calendar.where("date_day = DATE'2028-02-29'").count() == 1


@pytest.mark.parametrize("hours,status", [(26, "pass"), (27, "warn"), (50, "warn"), (51, "error")])
def test_freshness_thresholds(spark, hours, status):
    as_of = dt.datetime(2027, 1, 3, 12, tzinfo=dt.timezone.utc)
    loaded = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "_ingested_at timestamp")
    row = quality.source_freshness({"feed": loaded}, as_of).first()
    assert (row["status"], row["age_hours"]) == (status, float(hours))


def test_freshness_of_empty_source_is_error(spark):
    empty = spark.createDataFrame([], "_ingested_at timestamp")
    row = quality.source_freshness({"feed": empty}, "2027-01-03 12:00:00").first()
    assert (row["status"], row["newest_load_at"], row["age_hours"]) == ("error", None, None)
