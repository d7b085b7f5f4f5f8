"""Profiles of loads against plain counts, and a damaged load that stands out."""

import datetime as dt
import math
from statistics import mean

import pytest

from flightdeck import schemas
from flightdeck.jobs.analytics import feed_load_drift as job
from flightdeck.plans.load_drift import feed_load_drift
from flightdeck.sources.tables import read_table
from tests.conftest import ODD, SF

FEEDS = ["flight_rows", "flight_text_rows", "weather_rows", "fleet_days", "station_fleet_days"]


@pytest.mark.parametrize("tables", [SF, ODD])
def test_profiles_and_findings_equal_plain_counts(spark, tables):
    got = {(r.feed, r.column_name, r.loaded_at): r for r in job(spark, tables).collect()}
    seen = 0
    for feed in FEEDS:
        loads = {}
        for r in read_table(spark, tables, feed).collect():
            loads.setdefault(r._ingested_at, []).append(r)
        for column in (c for c in schemas.TABLES[feed].fieldNames() if c not in schemas.LINEAGE):
            history = []
            for time in sorted(loads):
                values = [r[column] for r in loads[time]]
                known = [v for v in values if v is not None and v == v]
                text = schemas.TABLES[feed][column].dataType.typeName() == "string"
                figures = (len(values), 100 * (len(values) - len(known)) / len(values), len(set(known)) if text else mean(known) if known else None)
                unusual = []
                for i, name in enumerate(("row_count", "missing_pct", "level")):
                    past = [h[i] for h in history[-28:] if h[i] is not None]
                    if len(history) >= 7 and past and figures[i] is not None:
                        width = max(past) - min(past) + 0.000001
                        unusual += [name] if figures[i] > max(past) + width or figures[i] < min(past) - width else []
                row = got[feed, column, time]
                assert (row.row_count, row.unusual) == (figures[0], unusual), (feed, column, time)
                assert math.isclose(row.missing_pct, figures[1], abs_tol=1e-9)
                assert (row.level is None) == (figures[2] is None) and (row.level is None or math.isclose(row.level, figures[2], abs_tol=1e-9))
                history.append(figures)
                seen += 1
    assert seen == len(got)


def test_a_damaged_load_is_named(spark):
    # Made-up loads: on the tenth day every delay is missing.
    start = dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc)
    rows = [("2026-03-01", "AA", i, "BOS", "LAX", None if d == 9 else 5.0, 1.0, 0, start + dt.timedelta(d), f"{d}") for d in range(11) for i in range(4)]
    found = feed_load_drift({"flights": spark.createDataFrame(rows, schemas.FLIGHT_ROWS)}).where("size(unusual) > 0").collect()
    assert [(r.loaded_at.day, r.column_name, r.level, r.unusual) for r in found] == [(10, "dep_delay", None, ["missing_pct"])]
