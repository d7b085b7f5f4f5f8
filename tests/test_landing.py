"""Landing the daily batches of all feeds."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from flightdeck import schemas
from flightdeck.functions.aggregates import rounded_share
from flightdeck.jobs import quality as jobs
from flightdeck.operators.checks import DataCheckError
from flightdeck.sources.tables import read_table
from tests.conftest import ODD, SF

T = dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc)
FEEDS = {
    "flights": ("flight_rows", jobs.validate_flight_batch),
    "weather": ("weather_rows", jobs.validate_weather_batch),
    "fleet": ("fleet_days", jobs.validate_fleet_batch),
}


@pytest.mark.parametrize("tables", [SF, ODD])
def test_daily_feeds_land_once(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = sorted(jobs.land_daily_feeds(spark, tables, root).collect())
    days = {}
    for r in report:
        days.setdefault(r.run_date, []).append(r)
    for r in report:
        same_day = days[r.run_date]
        assert r.build_allowed == (len({x.feed for x in same_day}) == 3 and all(x.landed for x in same_day))
    for feed, (table, validate) in FEEDS.items():
        broken = {}
        for r in validate(spark, tables).collect():
            broken.setdefault(r["_source_file"], []).extend([] if r.passed else [r.rule])
        sizes = dict(read_table(spark, tables, table).groupBy("_source_file").count().collect())
        mine = {r["_source_file"]: r for r in report if r.feed == feed}
        assert {k: (r.row_count, r.failed_rules, r.landed) for k, r in mine.items()} == {
            k: (sizes[k], sorted(rules), not rules) for k, rules in broken.items()
        }
        passed = {k: sizes[k] for k, rules in broken.items() if not rules}
        if passed:
            landed = spark.read.parquet(f"{root}/{feed}/files")
            assert dict(landed.groupBy("batch").count().collect()) == passed
            before = sorted(landed.inputFiles())
            assert sorted(jobs.land_daily_feeds(spark, tables, root).collect()) == report
            assert sorted(spark.read.parquet(f"{root}/{feed}/files").inputFiles()) == before


def test_share_is_rounded_on_its_exact_value(spark):
    df = spark.createDataFrame([(23, 80), (1, 3), (0, 0)], "part long, whole long")
    assert [r[0] for r in df.select(rounded_share(F.col("part"), F.col("whole"), 1)).collect()] == [28.8, 33.3, None]
