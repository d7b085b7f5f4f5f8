"""Small hand-made feeds (invented for the tests) and the results worked out by hand."""

import datetime as dt

from flightdeck import schemas

UTC = dt.timezone.utc
T1 = dt.datetime(2026, 8, 20, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2026, 8, 21, 6, 0, tzinfo=UTC)
F1 = "/landing/flights/2026-08-20/flights_20260820_00.parquet"
F2 = "/landing/flights/2026-08-21/flights_20260821_00.parquet"


def flights(spark):
    rows = [
        ("2026-08-20", "AA", 100, "JFK", "LAX", 5.0, 0.0, 0, T1, F1),
        ("2026-08-20", "AA", 100, "JFK", "LAX", 15.0, 10.0, 0, T2, F2),
        ("2026-08-20", "AA", 101, "JFK", "LAX", 15.5, 20.0, 0, T1, F1),
        ("2026-08-20", "AA", 102, "JFK", "LAX", 60.0, 50.0, 0, T1, F1),
        ("2026-08-20", "AA", 103, "JFK", "LAX", 60.5, 69.0, 0, T1, F1),
        ("2026-08-20", "AA", 104, "JFK", "LAX", None, None, 1, T1, F1),
        ("2026-08-20", "AA", 105, "JFK", "LAX", None, None, 0, T1, F1),
        ("2026-08-18", "AA", 106, "ORD", "LAX", -3.0, -8.0, 0, T2, F2),
    ]
    return spark.createDataFrame(rows, schemas.FLIGHT_ROWS)


def weather(spark):
    w1, w2 = "/landing/weather/w1.parquet", "/landing/weather/w2.parquet"
    rows = [
        ("2026-08-20", "JFK", 25.0, 8.0, 30.0, 2.0, 0, T1, w1),
        ("2026-08-20", "DEN", 18.0, 8.1, 10.0, 12.0, 1, T1, w1),
        ("2026-08-20", "MIA", 30.0, 0.0, 30.1, 15.0, 1, T1, w1),
        ("2026-08-20", "JFK", 26.0, 8.0, 30.0, 2.0, 0, T2, w2),
        ("2026-08-19", "SFO", 16.0, 0.0, 5.0, 1.9, 1, T2, w2),
    ]
    return spark.createDataFrame(rows, schemas.WEATHER_ROWS)


def fleet(spark):
    u1 = "/landing/fleet/u1.parquet"
    rows = [
        ("2026-08-20", "AC1", "JFK", "Active", 1, 3, 3, 0, 7.5, 6.0, 3600, 405, 1944000, 1458000, T1, u1),
        ("2026-08-20", "AC2", "JFK", "Maintenance", 0, 0, 0, 0, 0.0, 0.0, 0, 0, 0, 0, T1, u1),
        ("2026-08-20", "AC3", "DEN", "Active", 0, 0, 0, 0, 0.0, 0.0, 0, 0, 0, 0, T1, u1),
        ("2026-08-20", "AC4", "DEN", "Active", 1, 2, 2, 0, 5.0, 4.0, 2400, 300, 864000, 720000, T1, u1),
        ("2026-08-20", "AC5", "ATL", "Active", 1, 1, 0, 1, 0.0, 0.0, 0, 0, 0, 0, T1, u1),
    ]
    return spark.createDataFrame(rows, schemas.FLEET_DAYS)


# date_key, airport, flights(6), weather(temp, severe, season), fleet(4)
EXPECTED_MART = [
    (20260818, "ORD", 1, 0, -3.0, -8.0, 0, 0.0, None, None, None, None, None, None, None, None, None, None),
    (20260819, "SFO", None, None, None, None, None, None, 16.0, 0.0, 5.0, 1.9, True, "Summer", None, None, None, None),
    (20260820, "ATL", None, None, None, None, None, None, None, None, None, None, None, None, 1, 0, 0, 0.0),
    (20260820, "DEN", None, None, None, None, None, None, 18.0, 8.1, 10.0, 12.0, True, "Summer", 2, 2, 0, 2.5),
    (20260820, "JFK", 6, 1, 37.8, 37.3, 1, 50.0, 26.0, 8.0, 30.0, 2.0, False, "Summer", 2, 3, 1, 3.8),
    (20260820, "MIA", None, None, None, None, None, None, 30.0, 0.0, 30.1, 15.0, True, "Summer", None, None, None, None),
]
