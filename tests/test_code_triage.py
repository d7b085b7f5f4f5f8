"""Unlisted codes on a few made-up rows, worked out by hand."""

from flightdeck.plans.code_triage import unmatched_code_triage
from tests import golden


def test_unlisted_codes(spark):
    flights = spark.createDataFrame([("jfk ", "jfk ", golden.T1), ("JFK", "XXX", golden.T2), ("jfk ", None, golden.T2)], "origin string, dest string, _ingested_at timestamp")
    weather = spark.createDataFrame([("XXX", golden.T1)], "airport_code string, _ingested_at timestamp")
    airports = spark.createDataFrame([("JFK",), ("LAX",)], "iata string")
    feeds = {"weather": (weather, {"airport_code": "airports"}), "flights": (flights, {"origin": "airports", "dest": "airports"})}
    got = unmatched_code_triage(feeds, {"airports": (airports, "iata")}).orderBy("code").collect()
    assert [(r.list_name, r.code, r.use_count, r.feeds, r.first_loaded_at < r.last_loaded_at, r.likely_code) for r in got] == [
        ("airports", "XXX", 2, ["flights", "weather"], True, None),
        ("airports", "jfk ", 3, ["flights"], True, "JFK"),
    ]
