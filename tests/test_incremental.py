"""Laws of the incremental facts, checked against brute force on real loads."""

import os
import time

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import incremental
from flightdeck.operators.incremental import PartitionedTable
from flightdeck.plans import facts, staging
from flightdeck.plans.facts import FLEET_FACT, FLIGHT_FACT, WEATHER_FACT
from flightdeck.sources.storage import new_run_dir
from flightdeck.sources.tables import read_table
from tests.conftest import SF
from tests.helpers import assert_same_rows, spark_rows

FEEDS = {
    "flights": (FLIGHT_FACT, "flight_rows", staging.stage_flights, "fl_date"),
    "weather": (WEATHER_FACT, "weather_rows", staging.stage_weather, "obs_date"),
    "fleet": (FLEET_FACT, "fleet_days", staging.stage_fleet_days, "fl_date"),
}
LOADS = 12  # brute force replays this many loads one by one


def first_loads(spark, raw, n):
    loads = [r[0] for r in raw.select("_ingested_at").distinct().orderBy("_ingested_at").limit(n).collect()]
    return raw.where(F.col("_ingested_at") <= loads[-1]), loads


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_single_pass_replay_equals_daily_runs(spark, feed):
    spec, table_name, stage, date_text = FEEDS[feed]
    raw, loads = first_loads(spark, read_table(spark, SF, table_name), LOADS)
    daily = spec.table(spark, new_run_dir(spark, "test_daily_runs"))
    for load in loads:  # the literal daily operation: stage everything loaded so far, merge past the mark
        facts.merge_into_fact(spec, daily, stage(raw.where(F.col("_ingested_at") <= load)))
    single = spec.table(spark, new_run_dir(spark, "test_single_pass"))
    facts.merge_loads(spec, single, raw, stage, date_text)
    assert_same_rows(spark_rows(facts.read_fact(spec, single)), spark_rows(facts.read_fact(spec, daily)))


def test_flight_merge_equals_full_build_and_is_idempotent(spark):
    raw = read_table(spark, SF, "flight_rows")
    table = FLIGHT_FACT.table(spark, new_run_dir(spark, "test_flight_merge"))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw.where("_ingested_at < TIMESTAMP'2026-07-01 00:00:00'")))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw))
    after = spark_rows(facts.read_fact(FLIGHT_FACT, table))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw))
    assert spark_rows(facts.read_fact(FLIGHT_FACT, table)) == after
    full = spark_rows(FLIGHT_FACT.to_fact(staging.stage_flights(raw)))
    assert_same_rows(after, full)


def test_stream_of_loads_into_fleet_fact_is_idempotent(spark):
    raw, _ = first_loads(spark, read_table(spark, SF, "fleet_days"), LOADS)
    table = FLEET_FACT.table(spark, new_run_dir(spark, "test_fleet_replay"))
    facts.merge_loads(FLEET_FACT, table, raw, staging.stage_fleet_days, "fl_date")
    once = spark_rows(facts.read_fact(FLEET_FACT, table))
    facts.merge_loads(FLEET_FACT, table, raw, staging.stage_fleet_days, "fl_date")
    assert spark_rows(facts.read_fact(FLEET_FACT, table)) == once


def test_new_columns_are_appended_or_ignored(spark):
    raw, _ = first_loads(spark, read_table(spark, SF, "flight_rows"), 3)
    table = FLIGHT_FACT.table(spark, new_run_dir(spark, "test_evolve"))
    early = raw.where(F.col("_ingested_at") < F.lit(raw.agg(F.max("_ingested_at")).first()[0]))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(early))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw).withColumn("extra", F.lit(7)))
    fact = facts.read_fact(FLIGHT_FACT, table, extra=["extra"])
    assert fact.columns[-1] == "extra"
    last = raw.agg(F.max("_ingested_at")).first()[0]
    assert fact.where(F.col("extra").isNull() & (F.col("_ingested_at") == last)).count() == 0
    assert fact.where(F.col("extra").isNotNull() & (F.col("_ingested_at") < last)).count() == 0

    fleet_raw, _ = first_loads(spark, read_table(spark, SF, "fleet_days"), 3)
    fleet = FLEET_FACT.table(spark, new_run_dir(spark, "test_ignore"))
    facts.merge_into_fact(FLEET_FACT, fleet, staging.stage_fleet_days(fleet_raw).withColumn("extra", F.lit(1)))
    assert "extra" not in fleet.read().columns


def test_merge_rewrites_only_touched_partitions(spark):
    silver = staging.stage_weather(read_table(spark, SF, "weather_rows"))
    table = WEATHER_FACT.table(spark, new_run_dir(spark, "test_touched"))
    facts.full_refresh(WEATHER_FACT, table, silver)
    before = table.version()["partitions"]
    correction = silver.where("observation_date = DATE'2026-03-10'").withColumn("avg_temp_c", F.lit(99.0))
    table.merge(WEATHER_FACT.to_fact(correction), WEATHER_FACT.key, WEATHER_FACT.partition_value())
    after = table.version()["partitions"]
    assert set(before) == set(after)
    assert {month for month in before if before[month] != after[month]} == {"202603"}
    fact = facts.read_fact(WEATHER_FACT, table)
    assert fact.where("observation_date = DATE'2026-03-10' AND avg_temp_c <> 99.0").count() == 0
    assert fact.count() == silver.count()


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_no_row_is_lost_when_a_merge_stops_halfway(spark, monkeypatch, step):
    table = PartitionedTable(spark, new_run_dir(spark, "test_stopped"), "month")
    rows = lambda *values: spark.createDataFrame(values, "id int, month int, value string").drop("month")
    month = F.when(F.col("id") < 10, 1)
    table.merge(rows((1, 1, "a"), (2, 1, "b"), (10, None, "c")), ["id"], month)

    whole = getattr(PartitionedTable, step)

    def stopped(self, *args):
        if step == "_write":
            whole(self, *args)
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(PartitionedTable, step, stopped)
        with pytest.raises(OSError):
            table.merge(rows((2, 1, "new"), (3, 1, "d")), ["id"], month)
    read = lambda: {(r.id, r.value) for r in table.read().collect()}
    assert read() == {(1, "a"), (2, "b"), (10, "c")}
    table.merge(rows((2, 1, "new"), (3, 1, "d")), ["id"], month)
    assert read() == {(1, "a"), (2, "new"), (3, "d"), (10, "c")}


def test_the_content_of_a_version_is_read_once(spark, tmp_path):
    table = incremental.PartitionedTable(spark, str(tmp_path / "numbers"))
    table.overwrite(spark.range(3), mark=2)
    assert table.note("mark") == 2
    spark.sparkContext.setJobGroup("again", "reading a known version")
    assert table.note("mark") == 2
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("again")


def test_versions_of_a_key_meet_without_a_join(spark, tmp_path, monkeypatch):
    table, month = PartitionedTable(spark, str(tmp_path / "versions"), "month"), F.when(F.col("id") < 10, 1)
    rows = lambda *values: spark.createDataFrame(values, "id int, at int, value string")
    table.merge(rows((1, 5, "a"), (2, 5, "b"), (None, 5, "c"), (3, 5, "d")), ["id"], month)
    plans, write = [], PartitionedTable._write

    def noted(self, merged):
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return write(self, merged)

    monkeypatch.setattr(PartitionedTable, "_write", noted)
    table.merge(rows((1, 4, "older"), (2, 6, "newer"), (None, 6, "newer")), ["id"], month, latest=["at", "value"])
    read = lambda: {(r.id, r.value) for r in table.read().collect()}
    assert read() == {(1, "a"), (2, "newer"), (None, "newer"), (3, "d")}
    table.merge(rows((1, 4, "given"), (None, 4, "given")), ["id"], month)
    assert read() == {(1, "given"), (2, "newer"), (None, "given"), (3, "d")}
    assert len(plans) == 2
    for plan in plans:  # dealt out once, by ranges, and not joined
        assert "Join" not in plan and "hashpartitioning" not in plan and plan.count("rangepartitioning") == 1
