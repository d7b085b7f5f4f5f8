"""Delay propagation, figure revisions and fleet gaps on a few made-up rows, worked out by hand."""

import datetime as dt

from flightdeck.plans import delay_reports, fleet_gaps, staging
from tests import golden

NAN = float("nan")


def test_delay_propagation(spark):
    day = dt.date(2026, 8, 20)
    rows = [
        (day, "AAA", "CCC", 10.0, 30.0, False),  # 10 of 30 late minutes were there at departure
        (day, "AAA", "CCC", 50.0, 20.0, None),  # made up time on the way: 20 of 20
        (day, "BBB", "CCC", -5.0, 50.0, False),  # left early: explains nothing
        (day, "BBB", "DDD", 9.0, -3.0, False),  # arrived early: no delay at all
        (day, "BBB", "CCC", 90.0, 90.0, True),
        (day, "BBB", "CCC", NAN, 90.0, False),
        (day, "BBB", "CCC", None, 90.0, False),
        (day, None, "CCC", 90.0, 90.0, False),
    ]
    flights = spark.createDataFrame(rows, "flight_date date, origin_airport string, dest_airport string, dep_delay_minutes double, arr_delay_minutes double, is_cancelled boolean")
    got = sorted(tuple(r)[1:] for r in delay_reports.airport_delay_propagation(flights).collect())
    assert got == [
        ("AAA", "CCC", 30.0, 100.0, 30.0, 30.0, 1),
        ("BBB", "CCC", 0.0, 100.0, 0.0, 0.0, 2),
        ("BBB", "DDD", 0.0, 0.0, None, 0.0, 2),
    ]


def test_delay_figures_after_each_load(spark):
    got = delay_reports.delay_figure_revisions(staging.stage_flights(golden.flights(spark), per_load=True)).collect()
    # Flight 100 comes again in the second load, on time both times; the shares stay as they were.
    assert sorted((r.date_key, r.airport_code, r.revision, r.days_after, r.total_flights, r.cancelled_flights, r.pct_flights_delayed, r.pct_off_final) for r in got) == [
        (20260818, "ORD", 1, 3, 1, 0, 0.0, 0.0),
        (20260820, "JFK", 1, 0, 6, 1, 50.0, 0.0),
        (20260820, "JFK", 2, 1, 6, 1, 50.0, 0.0),
    ]


def test_delay_figures_follow_corrections(spark):
    at = [dt.datetime(2026, 8, d, 6, tzinfo=dt.timezone.utc) for d in (20, 21, 22)]
    day = "2026-08-20"
    rows = [
        (day, "AA", 1, "JFK", "LAX", 30.0, 30.0, 0, at[0], "a"),
        (day, "AA", 1, "JFK", "LAX", None, None, 1, at[1], "b"),  # cancelled after all
        (day, "AA", 2, "JFK", "LAX", 30.0, 30.0, 0, at[2], "c"),  # arrives late
    ]
    raw = spark.createDataFrame(rows, golden.schemas.FLIGHT_ROWS)
    got = delay_reports.delay_figure_revisions(staging.stage_flights(raw, per_load=True)).orderBy("revision").collect()
    assert [(r.total_flights, r.cancelled_flights, r.pct_flights_delayed, r.pct_off_final) for r in got] == [(1, 0, 100.0, 50.0), (1, 1, 0.0, -50.0), (2, 1, 50.0, 0.0)]


def test_utilization_gaps(spark):
    def days(key, *numbers):
        return [(f"2026-08-{n:02d}", key) for n in numbers]

    def moment(day, hour=0):
        return dt.datetime(2026, 8, day, hour, tzinfo=dt.timezone.utc)

    feed = spark.createDataFrame(
        [*days("A", 1, 1, 5, 8), *days("B", 1), *days("C", 2, 20), *days("D", 17), ("2026-08-25", None), (None, "A")], "fl_date string, aircraft_key string"
    )
    versions = spark.createDataFrame(
        [
            ("A", "Active", moment(1), None),
            ("B", "Active", moment(1), moment(4, 6)),  # a new operator within a day keeps the spell going
            ("B", "Active", moment(4, 6), moment(10)),
            ("B", "Stored", moment(10), moment(18, 1)),
            ("B", "Active", moment(18, 1), None),  # from the 19th on: only two silent days
            ("C", "Maintenance", moment(1), None),
        ],
        "tail_number string, status string, valid_from timestamp, valid_to timestamp",
    )
    got = sorted(tuple(r) for r in fleet_gaps.aircraft_utilization_gaps({"feed": feed}, versions).collect())
    d = [None, *(dt.date(2026, 8, n) for n in range(1, 32))]
    assert got == [
        ("feed", "A", d[2], d[4], 3, d[1], d[5]),
        ("feed", "A", d[9], d[20], 12, d[8], None),
        ("feed", "B", d[2], d[9], 8, d[1], None),
    ]
