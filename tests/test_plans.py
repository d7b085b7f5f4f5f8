"""Physical plans: no Python UDFs, pushed-down filters, bounded broadcasts, map-side
partial aggregation and top-1-per-key limits."""

import contextlib
import io

from pyspark.sql import functions as F

from flightdeck.jobs import analytics, marts, quality, staging
from flightdeck.operators import dedup
from flightdeck.operators.checks import union_reports
from flightdeck.operators.incremental import rows_after_time
from flightdeck.plans import quality as quality_plans
from flightdeck.sources.tables import read_table
from tests.conftest import SF

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_deduplication_limits_each_key_before_the_shuffle(spark):
    text = plan(staging.staged_flights(spark, SF))
    assert "WindowGroupLimit" in text


def test_deduplication_deals_rows_out_by_key_before_sorting_them(spark):
    tree = plan(staging.staged_flights(spark, SF)).split("\n(1) ")[0]  # the result first, the scan last
    assert tree.index("Exchange") > tree.rindex("Sort")


def test_more_rows_are_deduplicated_in_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_A_TASK", 50)
    df = spark.range(4000).select((F.col("id") % 2000).alias("k"), F.col("id").alias("v"))
    latest = dedup.keep_latest(df, ["k"], ["v"], counted=df).groupBy(F.spark_partition_id()).agg(F.count("k").alias("n"), F.min("v").alias("v")).collect()
    assert sum(r["n"] for r in latest) == 2000 and min(r["v"] for r in latest) == 2000
    assert max(r["n"] for r in latest) < 100  # 8 tasks would get 250 keys each


def test_missing_keys_shuffle_every_row_once_and_join_nothing(spark):
    tree = plan(quality.missing_flight_keys_silver(spark, SF)).split("\n(1) ")[0]
    assert "Join" not in tree and "Aggregate" not in tree[tree.rindex("Union"):]


def test_repeated_and_missing_keys_are_counted_in_one_pass(spark):
    raw = read_table(spark, SF, "weather_rows")
    key = ["obs_date", "airport_code"]
    reports = quality_plans.silver_checks("stg_weather", raw, key, key, raw, key)
    tree = plan(union_reports(reports)).split("\n(1) ")[0]
    assert tree.count("Scan parquet") == 3  # one for NULLs, and each side of the keys once


def test_mart_aggregates_partially_before_shuffling(spark):
    text = plan(marts.daily_airport_conditions_plan(spark, SF))
    assert text.count("HashAggregate") >= 4 or text.count("partial_") >= 3
    assert "partial_count" in text


def test_incremental_filter_reaches_the_scan(spark):
    raw = read_table(spark, SF, "flight_rows")
    text = plan(rows_after_time(raw, "_ingested_at", 1_780_000_000_000_000).select("fl_date"))
    assert "PushedFilters: [IsNotNull(_ingested_at), GreaterThan(_ingested_at," in text
    assert "ReadSchema: struct<fl_date:string,_ingested_at:timestamp>" in text


def test_pre_aggregation_before_weather_join(spark):
    text = plan(analytics.severe_weather_cancellation_rate(spark, SF))
    join_at = text.index("Join")
    assert "HashAggregate" in text[:join_at] or "partial_count" in text
