"""Taking a faulty load back out of the flight fact."""

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flightdeck import schemas
from flightdeck.operators.incremental import PartitionedTable
from flightdeck.plans import facts, staging
from flightdeck.plans.facts import FLIGHT_FACT
from flightdeck.sources.storage import new_run_dir
from flightdeck.sources.tables import read_standing, replace_table

DAYS = [dt.datetime(2026, 3, day, 6, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]


def micros(time):
    return int(time.timestamp()) * 1_000_000


def flight(number, delay, load, date="2026-02-27"):
    return (date, "AA", number, "BOS", "LAX", delay, 1.0, 0, DAYS[load], f"/landing/{load}.parquet")


def withdraw(table, raw, load):
    return facts.withdraw_loads(FLIGHT_FACT, table, raw, staging.flight_raw_key(), staging.stage_flights, micros(DAYS[load]), micros(DAYS[load]) + 1)


def delays(table):
    return {(r.flight_number, r.dep_delay_minutes) for r in table.read().collect()}


def test_flights_return_to_their_earlier_version_or_go(spark):
    rows = [
        flight(1, 5.0, 0), flight(1, 50.0, 1),  # corrected by the faulty load
        flight(2, 70.0, 1, "2026-01-31"),  # known from the faulty load alone, and alone in its month
        flight(3, 6.0, 0), flight(3, 60.0, 1), flight(3, 7.0, 2),  # mended since
        flight(4, 8.0, 0),
        (None, None, None, None, None, 1.0, None, None, DAYS[0], "/landing/0.parquet"), (None, None, None, None, None, 9.0, None, None, DAYS[1], "/landing/1.parquet"),
    ]
    raw = spark.createDataFrame(rows, schemas.FLIGHT_ROWS)
    table = FLIGHT_FACT.table(spark, new_run_dir(spark, "test_withdraw"))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw))
    changes = {(r.old.flight_number, r.old.dep_delay_minutes, r.new and r.new.dep_delay_minutes) for r in withdraw(table, raw, 1).collect()}
    assert changes == {(1, 50.0, 5.0), (2, 70.0, None), (None, 9.0, 1.0)}
    expected = {(1, 5.0), (3, 7.0), (4, 8.0), (None, 1.0)}
    assert delays(table) == expected

    number = table.version()["number"]
    assert withdraw(table, raw, 1).count() == 0 and table.version()["number"] == number
    for again in (facts.merge_into_fact, facts.full_refresh):
        again(FLIGHT_FACT, table, staging.stage_flights(facts.accepted(table, raw)))
        assert delays(table) == expected
    facts.merge_loads(FLIGHT_FACT, table, raw, staging.stage_flights, "fl_date")
    assert delays(table) == expected


def test_a_load_withdrawn_before_it_was_merged_stays_out(spark):
    raw = spark.createDataFrame([flight(1, 5.0, 0), flight(1, 50.0, 1), flight(2, 1.0, 1)], schemas.FLIGHT_ROWS)
    table = FLIGHT_FACT.table(spark, new_run_dir(spark, "test_withdraw_early"))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw.where("_source_file like '%/0.parquet'")))
    assert withdraw(table, raw, 1).count() == 0
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw))
    assert delays(table) == {(1, 5.0)}


def test_a_merge_works_after_a_half_written_version(spark):
    table = PartitionedTable(spark, new_run_dir(spark, "test_leftover"), "month")
    rows = lambda *values: spark.createDataFrame(values, "id int, value string")
    table.merge(rows((1, "a"), (2, "b")), ["id"], F.lit(1))
    # What a publish leaves when it stops: the folder of the next version without its file.
    rows().select("value").write.text(f"{table.path}/_versions/number=2")
    table.merge(rows((2, "new")), ["id"], F.lit(1))
    table.merge(rows((3, "c")), ["id"], F.lit(2))
    assert {(r.id, r.value) for r in table.read().collect()} == {(1, "a"), (2, "new"), (3, "c")}
    assert table.version()["number"] == 4 and table.changed_since(3) == {"2"}


def test_two_jobs_writing_at_once_are_an_error(spark):
    table = PartitionedTable(spark, new_run_dir(spark, "test_two_jobs"))
    frame = spark.createDataFrame([(1,)], "id int")
    table.overwrite(frame)
    stale = table.version()
    table.overwrite(frame)
    with pytest.raises(RuntimeError, match="another job"):
        table._add_version(stale, stale)


def test_the_mark_is_noted_and_read_without_rows(spark):
    raw = spark.createDataFrame([flight(1, 5.0, 0), flight(2, 5.0, 2)], schemas.FLIGHT_ROWS)
    table = FLIGHT_FACT.table(spark, new_run_dir(spark, "test_mark"))
    facts.merge_into_fact(FLIGHT_FACT, table, staging.stage_flights(raw))
    assert table.note("mark") == micros(DAYS[2])
    facts.full_refresh(FLIGHT_FACT, table, staging.stage_flights(raw.where("op_carrier_fl_num = 1")))
    assert table.note("mark") == micros(DAYS[0])


def test_a_standing_table_stays_readable_when_its_replacement_stops(spark, monkeypatch):
    path = new_run_dir(spark, "test_standing")
    frame = lambda value: spark.createDataFrame([(value,)], "value string")
    assert read_standing(spark, path) is None
    replace_table(frame("old"), path)
    broken = frame("new").withColumn("value", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        replace_table(broken, path)
    assert read_standing(spark, path).first().value == "old"
    assert replace_table(frame("new"), path).first().value == "new"
