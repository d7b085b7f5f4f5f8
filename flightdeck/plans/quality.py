"""Data quality: landing rules per batch and per row, feed-rule repairs and audits, the
warehouse's model check suites, and constraint audits.

Landing rules are plain boolean expressions over a row. Membership in a reference list
is computed once per row by a join against the list's distinct codes, so a rule never
collects the list to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import hours_between, severe_weather_flag, utc_timestamp
from flightdeck.functions.labels import DAILY_STATUSES, DELAY_CATEGORIES, SEASONS, UTILIZATION_LEVELS
from flightdeck.operators import checks
from flightdeck.operators.checks import pair_broken

# Landing ranges (inclusive) of the feed rules.
FLIGHT_NUMBER_RANGE = (100, 9999)
DEP_DELAY_RANGE = (-60, 500)
TEMPERATURE_RANGE = (-50, 80)
MIN_PRECIPITATION = 0
SEATS_PER_FLIGHT = 180
BLOCK_HOURS_PER_FLIGHT = 0.5


def with_membership(df: DataFrame, column: str, codes: DataFrame, code_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` equals one of the listed codes exactly.

    NULL values get NULL, so set rules ignore them.
    """
    listed = codes.select(F.col(code_column).alias(f"__{flag}")).where(F.col(f"__{flag}").isNotNull()).distinct()
    joined = df.join(listed, F.col(column) == F.col(f"__{flag}"), "left")
    return joined.withColumn(flag, F.when(F.col(column).isNotNull(), F.col(f"__{flag}").isNotNull())).drop(f"__{flag}")


def _outside(value: Column, low=None, high=None, is_double: bool = False) -> Column:
    outside = F.lit(False)
    if low is not None:
        outside = outside | (value < low)
    if high is not None:
        outside = outside | (value > high)
    known = value.isNotNull()
    if is_double:
        known = known & ~F.isnan(value)
    return known & outside


def _not_listed(flag: str) -> Column:
    return F.coalesce(~F.col(flag), F.lit(False))


def flight_rules(rows: DataFrame, carriers: DataFrame, airports: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The eleven flight landing rules as (name, failing) pairs over ``rows`` with flags."""
    flagged = with_membership(rows, "op_carrier", carriers, "carrier_code", "__carrier_known")
    flagged = with_membership(flagged, "origin", airports, "airport_code", "__origin_known")
    flagged = with_membership(flagged, "dest", airports, "airport_code", "__dest_known")
    rules = [
        *((f"{c}_not_null", F.col(c).isNull()) for c in ("fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest")),
        ("op_carrier_in_set", _not_listed("__carrier_known")),
        ("origin_in_set", _not_listed("__origin_known")),
        ("dest_in_set", _not_listed("__dest_known")),
        ("cancelled_in_set", F.col("cancelled").isNotNull() & ~F.col("cancelled").isin(0, 1)),
        ("op_carrier_fl_num_between", _outside(F.col("op_carrier_fl_num"), *FLIGHT_NUMBER_RANGE)),
        ("dep_delay_between", _outside(F.col("dep_delay"), *DEP_DELAY_RANGE, is_double=True)),
    ]
    return flagged, rules


def weather_rules(rows: DataFrame, airports: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The six weather landing rules."""
    flagged = with_membership(rows, "airport_code", airports, "airport_code", "__airport_known")
    rules = [
        ("obs_date_not_null", F.col("obs_date").isNull()),
        ("airport_code_not_null", F.col("airport_code").isNull()),
        ("airport_code_in_set", _not_listed("__airport_known")),
        ("has_severe_weather_in_set", F.col("has_severe_weather").isNotNull() & ~F.col("has_severe_weather").isin(0, 1)),
        ("avg_temp_c_between", _outside(F.col("avg_temp_c"), *TEMPERATURE_RANGE, is_double=True)),
        ("precipitation_mm_between", _outside(F.col("precipitation_mm"), MIN_PRECIPITATION, None, is_double=True)),
    ]
    return flagged, rules


def fleet_count_rules() -> list[tuple[str, Column]]:
    """The three flight-count consistency rules of the utilization feed."""
    scheduled = F.col("scheduled_flight_count")
    completed = F.col("completed_flight_count")
    cancelled = F.col("cancelled_flight_count")
    total = completed + cancelled
    return [
        ("scheduled_ge_completed", pair_broken(scheduled >= completed, scheduled, completed)),
        ("scheduled_ge_cancelled", pair_broken(scheduled >= cancelled, scheduled, cancelled)),
        ("scheduled_eq_sum", pair_broken(scheduled == total, scheduled, total)),
    ]


def fleet_rules(rows: DataFrame, airports: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The seven utilization landing rules."""
    flagged = with_membership(rows, "airport_code", airports, "airport_code", "__airport_known")
    status = F.col("operational_status")
    rules = [
        ("fl_date_not_null", F.col("fl_date").isNull()),
        ("aircraft_key_not_null", F.col("aircraft_key").isNull()),
        ("airport_code_in_set", _not_listed("__airport_known")),
        ("operational_status_in_set", status.isNotNull() & ~status.isin(*DAILY_STATUSES)),
        *fleet_count_rules(),
    ]
    return flagged, rules


def batch_report(flagged: DataFrame, rules: Sequence[tuple[str, Column]], batch_column: str = "_source_file") -> DataFrame:
    """One row per batch and rule: failing rows, whether the rule passed, whether the batch did.

    All rules of all batches are counted in one aggregation (partial counts per task),
    then unpivoted.
    """
    counts = flagged.groupBy(batch_column).agg(
        *(F.count(F.when(failing, F.lit(1))).alias(f"r{i}") for i, (_, failing) in enumerate(rules))
    )
    total = sum((F.col(f"r{i}") for i in range(len(rules))), F.lit(0))
    counts = counts.withColumn("batch_passed", total == 0)
    entries = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    return counts.selectExpr(
        batch_column, f"stack({len(rules)}, {entries}) as (rule, failing_rows)", "batch_passed"
    ).select(
        batch_column,
        "rule",
        F.col("failing_rows").cast("long").alias("failing_rows"),
        (F.col("failing_rows") == 0).alias("passed"),
        "batch_passed",
    )


def failed_rule_names(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted names of the rules a row breaks (empty when it breaks none)."""
    named = F.array(*(F.when(failing, F.lit(name)) for name, failing in rules))
    return F.array_sort(F.filter(named, lambda name: name.isNotNull()))


def fleet_count_violations(raw: DataFrame) -> DataFrame:
    """One row per utilization row and broken count rule, naming the rule."""
    broken = raw.withColumn("__broken", failed_rule_names(fleet_count_rules()))
    return broken.select(
        F.explode("__broken").alias("rule"),
        "fl_date", "aircraft_key", "airport_code", "_ingested_at",
        "scheduled_flight_count", "completed_flight_count", "cancelled_flight_count",
    )


def mask_cancelled_delays(raw: DataFrame) -> DataFrame:
    """NULL both delays where ``cancelled = 1``; other rows unchanged. Idempotent."""
    cancelled = F.col("cancelled") == 1
    return raw.withColumns(
        {
            "dep_delay": F.when(cancelled, F.lit(None).cast("double")).otherwise(F.col("dep_delay")),
            "arr_delay": F.when(cancelled, F.lit(None).cast("double")).otherwise(F.col("arr_delay")),
        }
    ).select(*raw.columns)


FLEET_COUNTS = ["is_scheduled_day", "scheduled_flight_count", "completed_flight_count", "cancelled_flight_count"]
FLEET_MEASURES = [
    "block_hours", "flight_hours", "total_distance_km", "total_passengers_carried",
    "available_seat_kilometers", "revenue_passenger_kilometers",
]


def zero_inactive_measures(raw: DataFrame) -> DataFrame:
    """Zero counts and measures of grounded or unscheduled days; zero measures when no
    flight completed. NULL status or flags match no condition. Idempotent."""
    types = dict(raw.dtypes)
    inactive = F.col("operational_status").isin("Maintenance", "Retired") | (F.col("is_scheduled_day") == 0)
    no_flights = F.col("completed_flight_count") == 0

    def zero(column: str) -> Column:
        return F.lit(0).cast(types[column])

    replaced = {c: F.when(inactive, zero(c)).otherwise(F.col(c)) for c in FLEET_COUNTS}
    replaced.update(
        {c: F.when(inactive | no_flights, zero(c)).otherwise(F.col(c)) for c in FLEET_MEASURES}
    )
    return raw.withColumns(replaced).select(*raw.columns)


def recompute_capacity_metrics(raw: DataFrame) -> DataFrame:
    """Expected block hours, seats, ASK and RPK from the counts, with a mismatch flag."""
    n = F.col("completed_flight_count").cast("long")
    distance = F.col("total_distance_km").cast("long")
    offered = F.lit(SEATS_PER_FLIGHT).cast("long") * n
    expected_block = F.bround(F.col("flight_hours") + F.lit(BLOCK_HOURS_PER_FLIGHT) * n, 2)
    expected_ask = offered * distance
    expected_rpk = F.col("total_passengers_carried").cast("long") * distance
    mismatch = (
        (expected_block != F.col("block_hours"))
        | (expected_ask != F.col("available_seat_kilometers"))
        | (expected_rpk != F.col("revenue_passenger_kilometers"))
    )
    return raw.select(
        "fl_date", "aircraft_key", "airport_code", "_ingested_at",
        offered.alias("offered_seats"),
        expected_block.alias("expected_block_hours"),
        expected_ask.alias("expected_ask"),
        expected_rpk.alias("expected_rpk"),
        mismatch.alias("capacity_mismatch"),
    )


def severe_weather_audit(raw: DataFrame) -> DataFrame:
    """Observations whose stored severe flag disagrees with the recomputed one."""
    expected = severe_weather_flag(F.col("precipitation_mm"), F.col("avg_wind_speed_kmh"), F.col("visibility_km"))
    return (
        raw.withColumn("expected_severe", expected)
        .where(~F.col("has_severe_weather").eqNullSafe(F.col("expected_severe")))
        .select(
            "obs_date", "airport_code", "precipitation_mm", "avg_wind_speed_kmh", "visibility_km",
            "has_severe_weather", "expected_severe", "_ingested_at",
        )
    )


# Freshness thresholds, in hours since the newest load.
FRESHNESS_WARN_HOURS = 26
FRESHNESS_ERROR_HOURS = 50


def source_freshness(sources: dict[str, DataFrame], as_of: str | dt.datetime) -> DataFrame:
    """Age of each source's newest load and pass/warn/error against the thresholds."""
    now = utc_timestamp(as_of)
    parts = None
    for name, df in sources.items():
        part = df.agg(F.max("_ingested_at").alias("newest_load_at")).select(F.lit(name).alias("source"), "newest_load_at")
        parts = part if parts is None else parts.unionByName(part)
    age = hours_between(now, F.col("newest_load_at"))
    status = (
        F.when(F.col("newest_load_at").isNull(), F.lit("error"))
        .when(F.col("age_hours") <= FRESHNESS_WARN_HOURS, F.lit("pass"))
        .when(F.col("age_hours") <= FRESHNESS_ERROR_HOURS, F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return parts.withColumn("age_hours", age).withColumn("status", status)


def primary_key_violations(table: str, df: DataFrame, column: str) -> DataFrame:
    """NULL rows plus every row whose value occurs more than once."""
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    violations = counted.agg(
        F.sum(F.when(F.col(column).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("violations")
    )
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("primary_key").alias("kind"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def foreign_key_violations(table: str, child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-NULL value absent from the parent key."""
    orphans = checks.orphan_keys(child, column, parent, parent_column)
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("foreign_key").alias("kind"),
        F.col("violations").cast("long"),
    )


def flight_fact_checks(fact: DataFrame, silver: DataFrame, dims: dict[str, DataFrame]) -> list[DataFrame]:
    name = "fact_flight_performance"
    not_null = [
        "flight_date", "carrier_code", "flight_number", "is_cancelled", "date_key", "origin_airport",
        "dest_airport", "delay_category", "_ingested_at",
    ]
    rules = [checks.not_null_rule(c) for c in not_null]
    rules += [
        checks.accepted_values_rule("is_cancelled", [True, False]),
        checks.accepted_values_rule("delay_category", DELAY_CATEGORIES),
    ]
    return [
        checks.row_rules_report(fact, name, rules),
        *_relationships(name, fact, dims, [
            ("carrier_code", "dim_carrier", "carrier_code"),
            ("date_key", "dim_date", "date_key"),
            ("origin_airport", "dim_airport", "airport_code"),
            ("dest_airport", "dim_airport", "airport_code"),
        ]),
        checks.count_report(
            name, "no_missing_business_keys", "no_missing_keys", "flight key",
            checks.check_no_missing_keys(fact, silver, FLIGHT_KEY_COLUMNS, FLIGHT_KEY_COLUMNS, stored=True),
        ),
    ]


FLIGHT_KEY_COLUMNS = ["flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport"]


def weather_fact_checks(fact: DataFrame, silver: DataFrame, dims: dict[str, DataFrame]) -> list[DataFrame]:
    name = "fact_weather_observation"
    rules = [checks.not_null_rule(c) for c in ("date_key", "airport_code", "has_severe_weather", "season")]
    rules.append(checks.accepted_values_rule("season", SEASONS))
    key = ["observation_date", "airport_code"]
    return [
        checks.row_rules_report(fact, name, rules),
        *_relationships(name, fact, dims, [
            ("date_key", "dim_date", "date_key"),
            ("airport_code", "dim_airport", "airport_code"),
        ]),
        checks.count_report(
            name, "no_missing_business_keys", "no_missing_keys", "weather key",
            checks.check_no_missing_keys(fact, silver, key, key, stored=True),
        ),
    ]


def fleet_fact_checks(fact: DataFrame, silver: DataFrame, dims: dict[str, DataFrame]) -> list[DataFrame]:
    name = "fact_aircraft_utilization"
    not_null = ["date_key", "aircraft_key", "airport_code", "operational_status", "is_scheduled_day", "utilization_level"]
    rules = [checks.not_null_rule(c) for c in not_null]
    rules += [
        checks.accepted_values_rule("operational_status", DAILY_STATUSES),
        checks.accepted_values_rule("utilization_level", UTILIZATION_LEVELS),
    ]
    key = ["flight_date", "aircraft_key", "airport_code"]
    return [
        checks.row_rules_report(fact, name, rules),
        *_relationships(name, fact, dims, [
            ("date_key", "dim_date", "date_key"),
            ("aircraft_key", "dim_aircraft", "tail_number"),
            ("airport_code", "dim_airport", "airport_code"),
        ]),
        checks.count_report(
            name, "no_missing_business_keys", "no_missing_keys", "utilization key",
            checks.check_no_missing_keys(fact, silver, key, key, stored=True),
        ),
    ]


def _relationships(name, fact, dims, links) -> list[DataFrame]:
    return [
        checks.count_report(
            name, f"relationships_{column}", "relationships", column,
            checks.orphan_keys(fact, column, dims[dim], field), rows="coalesce(sum(n), 0)",
        )
        for column, dim, field in links
    ]


def silver_checks(model: str, silver: DataFrame, key: Sequence[str], not_null: Sequence[str],
                  bronze: DataFrame, bronze_key: Sequence[str]) -> list[DataFrame]:
    """Not-NULL columns and key uniqueness (which blocks Gold), plus keys lost from Bronze."""
    return [
        checks.row_rules_report(silver, model, [checks.not_null_rule(c) for c in not_null]),
        checks.key_report(model, silver, bronze, list(key), list(bronze_key)),
    ]


def dimension_checks(model: str, df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Each key column not NULL and unique."""
    reports = [checks.row_rules_report(df, model, [checks.not_null_rule(c) for c in keys])]
    reports += [
        checks.count_report(model, f"unique_{c}", "unique", c, checks.check_unique(df, c)) for c in keys
    ]
    return reports
