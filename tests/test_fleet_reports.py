"""Maintenance visits and reconciled feeds, against rows worked out by hand and brute force."""

import datetime as dt

import pytest

from flightdeck.jobs import analytics
from flightdeck.jobs.staging import staged_fleet_days
from flightdeck.plans import staging
from flightdeck.plans.fleet_reports import maintenance_visits, reconcile_fleet_feeds
from flightdeck.sources.tables import read_table
from tests.conftest import ODD, SF
from tests.helpers import assert_same_rows, normalized, spark_rows

STAGED = "flight_date date, aircraft_key string, airport_code string, operational_status string, completed_flight_count int, block_hours double"


def day(n):
    return dt.date(2026, 3, n)


def test_visits_by_hand(spark):
    rows = [
        (day(1), "A", "JFK", "Active", 3, 4.25), (day(2), "A", "JFK", "Active", None, None),
        (day(3), "A", "ORD", "Maintenance", 0, 0.0), (day(7), "A", "LAX", "Maintenance", 0, 0.0),  # no report in between
        (day(8), "A", "LAX", "Active", 2, 2.5), (day(8), "A", "JFK", "Active", 1, 1.125),
        (day(9), "A", "LAX", "Active", 1, 9.0), (day(9), "A", None, "Maintenance", 1, 1.0),  # a day with both
        (day(1), "B", "JFK", "Maintenance", 0, 0.0), (day(2), "B", "JFK", None, 5, float("nan")), (day(3), "B", "JFK", "Maintenance", 0, 0.0),
        (day(1), "C", "JFK", "Active", 1, 1.0), (None, "C", "JFK", "Maintenance", 0, 0.0), (day(2), None, "JFK", "Maintenance", 0, 0.0),
    ]
    expected = [
        ("A", day(3), day(7), 2, ["LAX", "ORD"], None, 3, 4.25, True),
        ("A", day(9), day(9), 1, [], day(7), 3, 3.63, False),
        ("B", day(1), day(1), 1, ["JFK"], None, 0, 0.0, True),
        ("B", day(3), day(3), 1, ["JFK"], day(1), 5, float("nan"), False),
    ]
    assert_same_rows(spark_rows(maintenance_visits(spark.createDataFrame(rows, STAGED))), normalized(expected))


@pytest.mark.parametrize("tables", [SF, ODD])
def test_visits_cover_each_maintenance_day_once(spark, tables):
    days = {}
    for r in staged_fleet_days(spark, tables).collect():
        if r.aircraft_key is not None and r.flight_date is not None:
            days.setdefault(r.aircraft_key, {}).setdefault(r.flight_date, []).append(r)
    expected = []
    for key, reported in days.items():
        runs, previous, flights = [], False, 0
        for date in sorted(reported):
            if any(r.operational_status == "Maintenance" for r in reported[date]):
                runs = runs if previous else [*runs, [date, date, 0, flights]]
                runs[-1][1:3] = [date, runs[-1][2] + 1]
                previous, flights = True, 0
            else:
                previous, flights = False, flights + sum(r.completed_flight_count or 0 for r in reported[date])
        expected += [(key, first, last, n, since, last < max(reported)) for first, last, n, since in runs]
    found = analytics.maintenance_visits(spark, tables).select("aircraft_key", "first_day", "last_day", "maintenance_days", "flights_since", "ended")
    assert_same_rows(spark_rows(found), normalized(expected))


def test_feeds_compared_by_hand(spark):
    fleet = [(day(1), "A", "JFK", "Active", 2, 1.5), (day(1), "A", "ORD", "Active", 1, None), (day(2), "A", "JFK", "Active", None, float("nan")), (None, None, None, None, 1, 1.0)]
    station = [(day(1), "A", "ORD", "Active", 3, 1.5), (day(2), "A", "JFK", "Active", None, float("nan")), (day(3), "A", "JFK", "active", 1, 1.0), (None, None, None, None, 1, 1.0)]
    expected = [
        (day(1), "A", "differ", ["airports"], ["JFK", "ORD"], ["ORD"], ["Active"], ["Active"], 3, 3, 1.5, 1.5),
        (day(2), "A", "agree", [], ["JFK"], ["JFK"], ["Active"], ["Active"], None, None, float("nan"), float("nan")),
        (day(3), "A", "only_station", [], [], ["JFK"], [], ["active"], None, 1, None, 1.0),
        (None, None, "agree", [], [], [], [], [], 1, 1, 1.0, 1.0),
    ]
    found = reconcile_fleet_feeds(*(spark.createDataFrame(x, STAGED) for x in (fleet, station)))
    assert_same_rows(spark_rows(found), normalized(expected))


def test_every_aircraft_day_of_both_feeds_is_matched(spark):
    keys = [{(r.flight_date, r.aircraft_key) for r in staging.stage_fleet_days(read_table(spark, SF, t)).collect()} for t in ("fleet_days", "station_fleet_days")]
    found = analytics.reconcile_fleet_feeds(spark, SF).collect()
    assert {(r.flight_date, r.aircraft_key) for r in found if r.finding != "only_station"} == keys[0]
    assert {(r.flight_date, r.aircraft_key) for r in found if r.finding != "only_fleet"} == keys[1]
    assert len(found) == len(keys[0] | keys[1])
    assert all((r.finding == "differ") == bool(r.differences) for r in found)
