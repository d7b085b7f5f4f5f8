"""Approximate queries against exact brute force, and the clustered rewrite's file layout."""

import math

import pytest
from pyspark.sql import functions as F

from flightdeck.jobs import analytics, quality, staging
from flightdeck.sources.tables import read_table
from tests.conftest import SF, TEST_DATA_DIR


def within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_distinct_flights_within_error(spark):
    raw = read_table(spark, SF, "flight_rows")
    exact = {
        (r["fl_date"], r["origin"]): r["n"]
        for r in raw.where("op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND dest IS NOT NULL")
        .groupBy("fl_date", "origin")
        .agg(F.count_distinct("op_carrier", "op_carrier_fl_num", "dest").alias("n"))
        .collect()
    }
    estimates = analytics.approx_distinct_flights_per_origin_day(spark, SF).collect()
    assert len(estimates) == raw.select("fl_date", "origin").distinct().count()
    for r in estimates:
        assert within(r["distinct_flights"], exact.get((r["fl_date"], r["origin"]), 0))


def test_distinct_aircraft_within_error(spark):
    raw = read_table(spark, SF, "fleet_days").withColumn("month_start", F.trunc(F.to_date("fl_date"), "month"))
    exact = {
        (r["airport_code"], r["month_start"]): r["n"]
        for r in raw.groupBy("airport_code", "month_start").agg(F.count_distinct("aircraft_key").alias("n")).collect()
    }
    for r in analytics.approx_distinct_aircraft_per_airport_month(spark, SF).collect():
        assert within(r["distinct_aircraft"], exact[(r["airport_code"], r["month_start"])])


def test_delay_quantiles_within_rank_error(spark):
    flown = staging.staged_flights(spark, SF).where(
        "is_cancelled = false AND dep_delay_minutes IS NOT NULL AND NOT isnan(dep_delay_minutes)"
    ).withColumn("month_start", F.trunc("flight_date", "month"))
    groups = {}
    for r in flown.select("origin_airport", "month_start", "dep_delay_minutes").collect():
        groups.setdefault((r["origin_airport"], r["month_start"]), []).append(r["dep_delay_minutes"])
    for r in analytics.approx_delay_quantiles(spark, SF).collect():
        values = sorted(groups[(r["origin_airport"], r["month_start"])])
        n = len(values)
        assert r["n"] == n
        for q, estimate in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


@pytest.fixture
def six_partitions(spark):
    """Keeps shuffles in six partitions; else so few rows end up in one file."""
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "6"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_recluster_keeps_rows_and_separates_dates(spark, six_partitions):
    source = read_table(spark, SF, "fleet_days")
    rewritten = quality.recluster_fleet_bronze(spark, SF)
    assert sorted(map(str, rewritten.collect())) == sorted(map(str, source.collect()))
    files = {}
    for r in rewritten.select("fl_date", F.input_file_name().alias("file")).distinct().collect():
        files.setdefault(r.fl_date, set()).add(r.file)
    assert len(set.union(*files.values())) > 3
    assert all(len(x) == 1 for x in files.values())


def test_distinct_flights_of_the_largest_tables_within_error(spark):
    tables = f"{TEST_DATA_DIR}/sf0.1"
    complete = "op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND dest IS NOT NULL"
    exact = read_table(spark, tables, "flight_rows").groupBy("fl_date", "origin").agg(
        F.count_distinct(F.when(F.expr(complete), F.struct("op_carrier", "op_carrier_fl_num", "dest"))).alias("n")
    )
    exact = {(r.fl_date, r.origin): r.n for r in exact.collect()}
    estimates = {(r.fl_date, r.origin): r.distinct_flights for r in analytics.approx_distinct_flights_per_origin_day(spark, tables).collect()}
    assert estimates.keys() == exact.keys()
    assert [k for k in exact if not within(estimates[k], exact[k])] == []
