"""Miswritten codes put right in the feeds, against a plain replay of the same rule."""

from collections import Counter

import pytest

from flightdeck.jobs.quality import mend_feed_codes, unmatched_code_triage
from flightdeck.plans import staging
from flightdeck.plans.code_triage import mend_codes
from flightdeck.schemas import FLEET_KEY, FLIGHT_KEY, WEATHER_KEY
from flightdeck.sources.tables import read_table
from tests.conftest import ODD, SF

FLIGHT_LISTS = [None, "carriers", None, "airports", "airports"]
FEEDS = {
    "flight_rows": (staging.stage_flights, FLIGHT_KEY, FLIGHT_LISTS),
    "flight_text_rows": (staging.stage_flights_text, FLIGHT_KEY, FLIGHT_LISTS),
    "weather_rows": (staging.stage_weather, WEATHER_KEY, [None, "airports"]),
    "fleet_days": (staging.stage_fleet_days, FLEET_KEY, None),
}


@pytest.mark.parametrize("tables", [SF, ODD])
def test_changed_keys_equal_a_plain_replay(spark, tables):
    likely = {(r.list_name, r.code): r.likely_code for r in unmatched_code_triage(spark, tables).collect() if r.likely_code is not None}
    expected = set()
    for feed, (stage, key, lists) in FEEDS.items():
        lists = lists or [{"aircraft_key": "aircraft", "airport_code": "airports"}.get(c) for c in key]
        rows = [tuple(None if r[c] is None else str(r[c]) for c in key) for r in stage(read_table(spark, tables, feed)).collect()]
        mended = [tuple(likely.get((name, code), code) for name, code in zip(lists, row)) for row in rows]
        shared = Counter(mended)
        expected |= {(feed, *row, *[None] * (5 - len(row)), new, shared[new] > 1) for row, new in zip(rows, mended) if row != new}
    got = [(*r[:6], tuple(r.new_key), r.merged) for r in mend_feed_codes(spark, tables).collect()]
    assert len(expected) > 0
    assert len(got) == len(expected) and set(got) == expected


def test_mending_twice_changes_nothing_more(spark):
    # Made-up codes: one miswritten, one unknown, one listed.
    rows = spark.createDataFrame([(1, " jfk"), (2, "???"), (3, "JFK"), (4, None)], "n int, airport_code string")
    triage = spark.createDataFrame([("airports", " jfk", "JFK"), ("airports", "???", None), ("carriers", "JFK", "XX")], "list_name string, code string, likely_code string")
    once = mend_codes(rows, {"airport_code": "airports"}, triage)
    assert sorted(once.collect()) == [(1, "JFK"), (2, "???"), (3, "JFK"), (4, None)]
    assert sorted(mend_codes(once, {"airport_code": "airports"}, triage).collect()) == sorted(once.collect())
