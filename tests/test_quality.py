"""Checks and landing rules fed deliberately broken rows (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightdeck import schemas
from flightdeck.functions import strict_date
from flightdeck.operators import checks
from flightdeck.plans import quality

T = dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def refs(spark):
    carriers = spark.createDataFrame([("AA", "Sky One", None), ("DL", "Delta Two", "major")], schemas.CARRIERS)
    airports = spark.createDataFrame(
        [(c, f"{c} field", "City", None, "Land", None) for c in ("JFK", "LAX", "ORD")], schemas.AIRPORTS
    )
    return carriers, airports


def flight(num, carrier="AA", origin="JFK", dest="LAX", dep=5.0, cancelled=0, source="b1", fl_date="2026-03-01"):
    return (fl_date, carrier, num, origin, dest, dep, dep, cancelled, T, source)


def test_flight_rules_per_batch(spark, refs):
    rows = spark.createDataFrame(
        [
            flight(100), flight(101, carrier="aa"), flight(102, origin=None), flight(50), flight(103, dep=-61.0),
            flight(104, dep=float("nan")), flight(105, cancelled=2), flight(106, dest="XXX"),
            flight(200, source="b2"), flight(200, source="b2"),
        ],
        schemas.FLIGHT_ROWS,
    )
    report = quality.batch_report(*quality.flight_rules(rows, *refs))
    got = {(r["_source_file"], r["rule"]): (r["failing_rows"], r["batch_passed"]) for r in report.collect()}
    assert len(got) == 22
    assert got[("b1", "op_carrier_in_set")] == (1, False)
    assert got[("b1", "origin_not_null")] == (1, False)
    assert got[("b1", "origin_in_set")] == (0, False)  # NULL is ignored by set rules
    assert got[("b1", "op_carrier_fl_num_between")] == (1, False)
    assert got[("b1", "dep_delay_between")] == (1, False)  # NaN ignored, -61 fails
    assert got[("b1", "cancelled_in_set")] == (1, False)
    assert got[("b1", "dest_in_set")] == (1, False)
    assert all(passed for (batch, _), (_, passed) in got.items() if batch == "b2")


def test_failed_rule_names_are_sorted(spark, refs):
    rows = spark.createDataFrame([flight(50, carrier="zz", dest="XXX"), flight(300)], schemas.FLIGHT_ROWS)
    flagged, rules = quality.flight_rules(rows, *refs)
    tagged = {r["op_carrier_fl_num"]: r["failed"] for r in flagged.select("op_carrier_fl_num", quality.failed_rule_names(rules).alias("failed")).collect()}
    assert tagged == {50: ["dest_in_set", "op_carrier_fl_num_between", "op_carrier_in_set"], 300: []}


def test_fleet_count_rules(spark):
    base = ("2026-03-01", "AC1", "JFK", "Active", 1)
    tail = (1.0, 1.0, 100, 10, 1, 1, T, "u")
    rows = spark.createDataFrame(
        [base + (3, 3, 0) + tail, base + (2, 3, 0) + tail, base + (None, 1, 0) + tail, base + (None, None, None) + tail],
        schemas.FLEET_DAYS,
    )
    broken = sorted((r["scheduled_flight_count"] or -1, r["rule"]) for r in quality.fleet_count_violations(rows).collect())
    assert broken == [
        (-1, "scheduled_eq_sum"), (-1, "scheduled_ge_cancelled"), (-1, "scheduled_ge_completed"),
        (2, "scheduled_eq_sum"), (2, "scheduled_ge_completed"),
    ]


def test_severe_weather_audit(spark):
    rows = spark.createDataFrame(
        [
            ("d", "JFK", 1.0, 8.0, 30.0, 2.0, 0, T, "w"),  # exactly on every threshold: not severe
            ("d", "JFK", 1.0, 8.1, 1.0, 9.0, 0, T, "w"),  # severe, flagged 0
            ("d", "JFK", 1.0, None, 1.0, 9.0, 0, T, "w"),  # unknown expected, flag 0
            ("d", "JFK", 1.0, 1.0, float("nan"), 9.0, 1, T, "w"),  # NaN cannot make it severe
        ],
        schemas.WEATHER_ROWS,
    )
    got = sorted((r["precipitation_mm"] or -1, r["expected_severe"]) for r in quality.severe_weather_audit(rows).collect())
    assert got == [(-1, None), (1.0, None), (8.1, 1)]


def test_zero_inactive_measures_is_idempotent(spark):
    rows = spark.createDataFrame(
        [
            ("d", "AC1", "JFK", "Maintenance", 1, 2, 2, 0, 5.0, 4.0, 900, 300, 10, 9, T, "u"),
            ("d", "AC2", "JFK", "Active", 1, 2, 0, 2, 1.0, 1.0, 900, 300, 10, 9, T, "u"),
            ("d", "AC3", "JFK", None, None, 2, 2, 0, 5.0, 4.0, 900, 300, 10, 9, T, "u"),
        ],
        schemas.FLEET_DAYS,
    )
    once = quality.zero_inactive_measures(rows)
    got = {r["aircraft_key"]: (r["scheduled_flight_count"], r["block_hours"], r["total_distance_km"]) for r in once.collect()}
    assert got == {"AC1": (0, 0.0, 0), "AC2": (2, 0.0, 0), "AC3": (2, 5.0, 900)}
    assert sorted(quality.zero_inactive_measures(once).collect()) == sorted(once.collect())


def test_mask_cancelled_delays(spark, refs):
    rows = spark.createDataFrame([flight(1, cancelled=1), flight(2, cancelled=2), flight(3, dep=float("nan"))], schemas.FLIGHT_ROWS)
    masked = {r["op_carrier_fl_num"]: r["dep_delay"] for r in quality.mask_cancelled_delays(rows).collect()}
    assert masked[1] is None and masked[2] == 5.0


def test_model_checks_find_planted_defects(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "zz")], "k int, v string")
    parent = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    assert checks.check_not_null(df, "k").count() == 1
    assert checks.check_unique(df, "k").count() == 1
    assert checks.check_relationship(df, "v", parent, "v").count() == 1
    assert checks.check_accepted_values(df, "v", ["a", "b", "c"]).count() == 1
    source = spark.createDataFrame([("2026-8-1", None), ("2026-08-02", "x")], "d string, c string")
    target = spark.createDataFrame([(dt.date(2026, 8, 1), None), (dt.date(2026, 8, 2), "x")], "d date, c string")
    missing = checks.check_no_missing_keys(target, source, ["d", "c"], ["d", "c"]).collect()
    assert [tuple(r) for r in missing] == [("2026-8-1", None)]  # text comparison; NULL matches NULL


def test_blocking_check_raises(spark):
    df = spark.createDataFrame([(1,), (1,)], "k int")
    report = checks.count_report("m", "unique_k", "unique", "k", checks.check_unique(df, "k"), blocking=True)
    with pytest.raises(checks.DataCheckError, match="unique_k"):
        checks.gate(report)


def test_strict_date_fails_on_junk(spark):
    ok = spark.createDataFrame([(" 2026-3-5",), (None,)], "d string").select(strict_date("d").alias("d")).collect()
    assert [r["d"] for r in ok] == [dt.date(2026, 3, 5), None]
    with pytest.raises(Exception, match="unparsable date"):
        spark.createDataFrame([("2026-03-05x",)], "d string").select(strict_date("d")).collect()


def test_range_and_pair_checks(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 3, 2, 1), (2, float("nan"), 1, 2, 0), (3, -5.0, None, 1, 1), (4, None, 2, 1, 1)],
        "id int, x double, scheduled int, completed int, cancelled int",
    )
    assert [r["id"] for r in checks.check_between(df, "x", 0, 10).collect()] == [3]
    assert sorted(r["id"] for r in checks.check_pair_at_least(df, "scheduled", "completed").collect()) == [2, 3]
    total = F.col("completed") + F.col("cancelled")
    assert sorted(r["id"] for r in checks.check_pair_equal(df, "scheduled", total).collect()) == [2, 3]


def test_seed_csv_keeps_leading_zeros(spark):
    import pathlib
    import tempfile

    from flightdeck.sources.tables import load_seed

    seed = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "aircraft.csv"
    header = ",".join(schemas.AIRCRAFT.fieldNames())
    # A made-up aircraft list row.
    seed.write_text(header + "\nN1,038412,Maker,M1,M1-100,Narrowbody,MK1,M1,2010,2010-05-01,180,8,0,172,70000,5000,Sky One,Active\n")
    row = load_seed(spark, str(seed), schemas.AIRCRAFT).first()
    assert row["serial_number"] == "038412" and row["delivery_date"] == dt.date(2010, 5, 1)
