"""The correction audit against a brute-force count over collected rows."""

import pytest

from flightdeck.plans.analytics import flight_correction_audit
from flightdeck.sources.tables import read_table
from tests.conftest import ODD, SF


@pytest.mark.parametrize("tables", [SF, ODD], ids=["sf0.01", "odd"])
def test_correction_audit_against_brute_force(spark, tables):
    raw = read_table(spark, tables, "flight_rows")
    audit = {tuple(r[:5]): r for r in flight_correction_audit(raw).collect()}
    groups = {}
    for r in raw.collect():
        groups.setdefault((r["fl_date"], r["op_carrier"], r["op_carrier_fl_num"], r["origin"], r["dest"]), []).append(r)

    def version(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in (r["dep_delay"], r["arr_delay"], r["cancelled"]))

    expected = {}
    for key, members in groups.items():
        if len(members) < 2:
            continue
        first = min(m["_ingested_at"] for m in members)
        last = max(m["_ingested_at"] for m in members)
        at_first = {version(m) for m in members if m["_ingested_at"] == first}
        at_last = {version(m) for m in members if m["_ingested_at"] == last}
        changed = any(a != b for a in at_first for b in at_last)
        expected[key] = (len(members), len({m["_ingested_at"] for m in members}), len({version(m) for m in members}), changed)
    got = {k: (r["row_count"], r["load_count"], r["version_count"], r["changed"]) for k, r in audit.items()}
    assert got == expected


def test_flights_loaded_once_are_set_aside_before_versions_are_compared(spark):
    columns = "fl_date string, op_carrier string, op_carrier_fl_num long, origin string, dest string, dep_delay double, arr_delay double, cancelled long, load int"
    once = [(f"2026-01-{day:02d}", "ZE", 1, "QRV", "QZE", 1.0, 1.0, 0, 1) for day in range(1, 29)]
    repeated = [(None, "ZE", 1, None, "QZE", delay, 1.0, 0, load) for delay, load in ((1.0, 1), (1.0, 2), (5.0, 3))]
    raw = spark.createDataFrame(once + repeated, columns).selectExpr("* except (load)", "timestamp_seconds(load) as _ingested_at")
    audit = flight_correction_audit(raw)
    (row,) = audit.collect()
    assert (row["origin"], row["row_count"], row["load_count"], row["version_count"], row["changed"]) == (None, 3, 3, 2, True)
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.index("Expand") < plan.index("Join LeftSemi")  # only what the join lets through is multiplied
