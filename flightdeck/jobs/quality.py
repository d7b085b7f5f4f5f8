"""Data-quality jobs: landing rules, quarantine, feed-rule audits, freshness, the
warehouse check report and constraint audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from flightdeck.jobs.quality_checks import dimension_frames
from flightdeck.operators import checks
from flightdeck.operators.scd import scd2_from_snapshots
from flightdeck.plans import code_triage, dimensions, marts, quality, staging
from flightdeck.plans.facts import FLEET_FACT, FLIGHT_FACT, WEATHER_FACT
from flightdeck.schemas import FLEET_KEY, FLIGHT_KEY, FLIGHT_LANDING, FLIGHT_RAW_KEY, WEATHER_KEY
from flightdeck.sources import landing
from flightdeck.sources.storage import new_run_dir
from flightdeck.sources.tables import materialize, read_if_exists, read_table, write_clustered

# The time the freshness report is taken at.
FRESHNESS_AS_OF = "2027-01-03 12:00:00"


def _flight_rules(spark: SparkSession, tables_dir: str):
    return quality.flight_rules(
        read_table(spark, tables_dir, "flight_rows"),
        read_table(spark, tables_dir, "carriers"),
        read_table(spark, tables_dir, "airports"),
    )


def validate_flight_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven flight landing rules per batch: failing rows and pass flags."""
    return quality.batch_report(*_flight_rules(spark, tables_dir))


def validate_weather_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six weather landing rules per batch."""
    return quality.batch_report(
        *quality.weather_rules(read_table(spark, tables_dir, "weather_rows"), read_table(spark, tables_dir, "airports"))
    )


def validate_fleet_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven utilization landing rules per batch."""
    return quality.batch_report(
        *quality.fleet_rules(read_table(spark, tables_dir, "fleet_days"), read_table(spark, tables_dir, "airports"))
    )


def quarantine_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw flights into two tables: clean rows as they came, and quarantined rows with
    the rules that each breaks. Returns both."""
    raw = read_table(spark, tables_dir, "flight_rows")
    flagged, rules = _flight_rules(spark, tables_dir)
    tagged = flagged.withColumn("failed_rules", quality.failed_rule_names(rules)).select(*raw.columns, "failed_rules")
    run_dir = new_run_dir(spark, "quarantine_flight_rows")
    clean = materialize(tagged.where(F.size("failed_rules") == 0).select(*raw.columns), f"{run_dir}/flights_raw")
    held = materialize(tagged.where(F.size("failed_rules") > 0), f"{run_dir}/flights_quarantine")
    no_rules = F.array().cast("array<string>")
    return clean.select("*", no_rules.alias("failed_rules"), F.lit(False).alias("quarantined")).unionByName(
        held.withColumn("quarantined", F.lit(True))
    )


def land_validated_flights(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land every flight batch that passes all rules under its run date.

    Give the same ``landing_dir`` each day; batches landed there before are not written again.
    """
    run_dir = new_run_dir(spark, "land_validated_flights")
    flagged, rules = _flight_rules(spark, tables_dir)
    judged = materialize(landing.judge_batches(flagged, rules), f"{run_dir}/judged")
    landing_dir = landing_dir or f"{run_dir}/landing/flights"
    landing.land_new_batches(flagged, judged, landing_dir, landing.to_flight_landing)
    schema = StructType([*FLIGHT_LANDING.fields, StructField("run_date", DateType())])
    landed = read_if_exists(spark, f"{landing_dir}/files", schema)
    if landed is None:  # no batch passed
        landed = spark.createDataFrame([], schema)
    return landed.select("run_date", *landing.FLIGHT_LANDING_NAMES.values())


def land_daily_feeds(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the batches of all three feeds that pass their rules, and report every batch.

    A day may be built once it has a batch of each feed and all its batches passed. Give
    the same ``landing_root`` each day; batches landed there before are not written again.
    """
    run_dir = new_run_dir(spark, "land_daily_feeds")
    airports = read_table(spark, tables_dir, "airports")
    feeds = {
        "flights": (_flight_rules(spark, tables_dir), landing.to_flight_landing),
        "weather": (quality.weather_rules(read_table(spark, tables_dir, "weather_rows"), airports), landing.to_weather_landing),
        "fleet": (quality.fleet_rules(read_table(spark, tables_dir, "fleet_days"), airports), landing.to_fleet_landing),
    }
    reports = []
    for feed, ((flagged, rules), to_landing) in feeds.items():
        judged = materialize(landing.judge_batches(flagged, rules), f"{run_dir}/judged/{feed}")
        landing.land_new_batches(flagged, judged, f"{landing_root or run_dir}/{feed}", to_landing)
        reports.append(judged.withColumn("feed", F.lit(feed)))
    batches = checks.union_reports(reports)
    complete = (F.count_distinct("feed") == len(feeds)) & F.bool_and("landed")
    return batches.join(batches.groupBy("run_date").agg(complete.alias("build_allowed")), "run_date").select(
        "feed", "_source_file", "run_date", "row_count", "failed_rules", "landed", "build_allowed"
    )


def fleet_count_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw utilization rows with inconsistent flight counts, one row per broken rule."""
    return quality.fleet_count_violations(read_table(spark, tables_dir, "fleet_days"))


def mask_cancelled_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flights with both delays blanked on cancelled legs."""
    return quality.mask_cancelled_delays(read_table(spark, tables_dir, "flight_rows"))


def zero_inactive_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw utilization with counts and measures zeroed on inactive aircraft-days."""
    return quality.zero_inactive_measures(read_table(spark, tables_dir, "fleet_days"))


def recompute_capacity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected block hours, seats, ASK and RPK per utilization row, with a mismatch flag."""
    return quality.recompute_capacity_metrics(read_table(spark, tables_dir, "fleet_days"))


def severe_weather_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows whose stored severe flag disagrees with the readings."""
    return quality.severe_weather_audit(read_table(spark, tables_dir, "weather_rows"))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each raw feed's newest load, with pass, warn or error."""
    names = ["flight_rows", "flight_text_rows", "weather_rows", "fleet_days"]
    return quality.source_freshness({n: read_table(spark, tables_dir, n) for n in names}, FRESHNESS_AS_OF)


def missing_weather_keys_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather keys missing from Silver when compared as text."""
    raw = read_table(spark, tables_dir, "weather_rows")
    return checks.check_no_missing_keys(staging.stage_weather(raw), raw, WEATHER_KEY, ["obs_date", "airport_code"])


def missing_flight_keys_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text-feed flight keys missing from Silver when compared as text."""
    raw = read_table(spark, tables_dir, "flight_text_rows")
    return checks.check_no_missing_keys(staging.stage_flights_text(raw), raw, FLIGHT_KEY, FLIGHT_RAW_KEY)


def recluster_fleet_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw utilization table rewritten, range-clustered by operation date, elsewhere."""
    path = f"{new_run_dir(spark, 'recluster_fleet_bronze')}/bronze/aircraft_utilization_raw"
    return write_clustered(read_table(spark, tables_dir, "fleet_days"), path, ["fl_date"], ["aircraft_key", "airport_code"])


def _full_facts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        FLIGHT_FACT.name: FLIGHT_FACT.to_fact(staging.stage_flights(read_table(spark, tables_dir, "flight_rows"))),
        WEATHER_FACT.name: WEATHER_FACT.to_fact(staging.stage_weather(read_table(spark, tables_dir, "weather_rows"))),
        FLEET_FACT.name: FLEET_FACT.to_fact(staging.stage_fleet_days(read_table(spark, tables_dir, "fleet_days"))),
    }


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dimension primary keys and nine fact foreign keys, checked against the data.

    Each fact is built once and stored with its foreign keys alone, which all its checks read.
    """
    dims, run_dir = dimension_frames(spark, tables_dir), new_run_dir(spark, "audit_constraints")
    keys = ["date_key", "carrier_code", "origin_airport", "dest_airport", "airport_code", "aircraft_key"]
    built = {name: materialize(fact.select(*(c for c in keys if c in fact.columns)), f"{run_dir}/{name}") for name, fact in _full_facts(spark, tables_dir).items()}
    flights, weather, fleet = built[FLIGHT_FACT.name], built[WEATHER_FACT.name], built[FLEET_FACT.name]
    parts = [
        quality.primary_key_violations("dim_date", dims["dim_date"], "date_key"),
        quality.primary_key_violations("dim_airport", dims["dim_airport"], "airport_code"),
        quality.primary_key_violations("dim_carrier", dims["dim_carrier"], "carrier_code"),
        quality.primary_key_violations("dim_aircraft", dims["dim_aircraft"], "tail_number"),
    ]
    links = [
        ("fact_flight_performance", flights, "date_key", "dim_date", "date_key"),
        ("fact_flight_performance", flights, "carrier_code", "dim_carrier", "carrier_code"),
        ("fact_flight_performance", flights, "origin_airport", "dim_airport", "airport_code"),
        ("fact_flight_performance", flights, "dest_airport", "dim_airport", "airport_code"),
        ("fact_weather_observation", weather, "date_key", "dim_date", "date_key"),
        ("fact_weather_observation", weather, "airport_code", "dim_airport", "airport_code"),
        ("fact_aircraft_utilization", fleet, "date_key", "dim_date", "date_key"),
        ("fact_aircraft_utilization", fleet, "aircraft_key", "dim_aircraft", "tail_number"),
        ("fact_aircraft_utilization", fleet, "airport_code", "dim_airport", "airport_code"),
    ]
    parts += [quality.foreign_key_violations(t, child, c, dims[d], f) for t, child, c, d, f in links]
    return checks.union_reports(parts)


def warehouse_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver, the dimensions, history, facts and mart, then run every model check.

    Tables are stored first and every check reads the stored tables; the report has one
    row per check with its failing-row count.
    """
    run_dir = new_run_dir(spark, "warehouse_check_report")
    bronze = {
        "flights": read_table(spark, tables_dir, "flight_rows"),
        "weather": read_table(spark, tables_dir, "weather_rows"),
        "fleet": read_table(spark, tables_dir, "fleet_days"),
    }
    silver = {
        "stg_flights": materialize(staging.stage_flights(bronze["flights"]), f"{run_dir}/silver/stg_flights"),
        "stg_weather": materialize(staging.stage_weather(bronze["weather"]), f"{run_dir}/silver/stg_weather"),
        "stg_aircraft_utilization": materialize(
            staging.stage_fleet_days(bronze["fleet"]), f"{run_dir}/silver/stg_aircraft_utilization"
        ),
    }
    return build_check_report(spark, tables_dir, run_dir, bronze, silver)


def build_check_report(spark, tables_dir, run_dir, bronze, silver, gold=None, silver_report=None) -> DataFrame:
    """Store (or take) the Gold tables and evaluate all model checks over them.

    ``silver_report`` holds the checks of these Silver tables if they have been evaluated already.
    """
    from flightdeck.jobs.dimensions import AIRCRAFT_CHECK_COLUMNS

    if gold is None:
        dims = {name: materialize(df, f"{run_dir}/gold/{name}") for name, df in dimension_frames(spark, tables_dir).items()}
        history = scd2_from_snapshots(read_table(spark, tables_dir, "aircraft_states"), "tail_number", AIRCRAFT_CHECK_COLUMNS)
        scd2 = materialize(dimensions.dim_aircraft_scd2(history), f"{run_dir}/gold/dim_aircraft_scd2")
        fact_tables = {
            FLIGHT_FACT.name: FLIGHT_FACT.to_fact(silver["stg_flights"]),
            WEATHER_FACT.name: WEATHER_FACT.to_fact(silver["stg_weather"]),
            FLEET_FACT.name: FLEET_FACT.to_fact(silver["stg_aircraft_utilization"]),
        }
        fact_tables = {n: materialize(df, f"{run_dir}/gold/{n}") for n, df in fact_tables.items()}
        mart = materialize(
            marts.daily_airport_conditions(silver["stg_flights"], silver["stg_weather"], silver["stg_aircraft_utilization"]),
            f"{run_dir}/gold/mart_daily_airport_conditions",
        )
        gold = {**dims, "dim_aircraft_scd2": scd2, **fact_tables, "mart_daily_airport_conditions": mart}
    silver_reports = silver_model_checks(bronze, silver) if silver_report is None else [silver_report]
    return checks.union_reports([*silver_reports, *gold_model_checks(silver, gold)])


def model_checks(bronze, silver, gold) -> list[DataFrame]:
    """All model checks of the warehouse, as report fragments."""
    return [*silver_model_checks(bronze, silver), *gold_model_checks(silver, gold)]


def silver_model_checks(bronze, silver) -> list[DataFrame]:
    """The checks of the Silver tables against their keys and the raw feeds, as report fragments."""
    reports = []
    reports += quality.silver_checks(
        "stg_flights", silver["stg_flights"], FLIGHT_KEY, ["flight_date", "carrier_code", "origin_airport", "dest_airport"],
        bronze["flights"], FLIGHT_RAW_KEY,
    )
    reports += quality.silver_checks(
        "stg_weather", silver["stg_weather"], WEATHER_KEY, ["observation_date", "airport_code"],
        bronze["weather"], ["obs_date", "airport_code"],
    )
    reports += quality.silver_checks(
        "stg_aircraft_utilization", silver["stg_aircraft_utilization"], FLEET_KEY, ["flight_date", "aircraft_key"],
        bronze["fleet"], ["fl_date", "aircraft_key", "airport_code"],
    )
    return reports


def gold_model_checks(silver, gold) -> list[DataFrame]:
    """The checks of the dimensions, the facts and the mart, as report fragments."""
    dims = {k: gold[k] for k in ("dim_date", "dim_airport", "dim_carrier", "dim_aircraft")}
    reports = quality.flight_fact_checks(gold[FLIGHT_FACT.name], silver["stg_flights"], dims)
    reports += quality.weather_fact_checks(gold[WEATHER_FACT.name], silver["stg_weather"], dims)
    reports += quality.fleet_fact_checks(gold[FLEET_FACT.name], silver["stg_aircraft_utilization"], dims)
    reports += quality.dimension_checks("dim_date", gold["dim_date"], ["date_day", "date_key"])
    reports += quality.dimension_checks("dim_airport", gold["dim_airport"], ["airport_code"])
    reports += quality.dimension_checks("dim_carrier", gold["dim_carrier"], ["carrier_code"])
    reports += quality.dimension_checks("dim_aircraft", gold["dim_aircraft"], ["tail_number"])
    scd2 = gold["dim_aircraft_scd2"]
    reports.append(
        checks.row_rules_report(
            scd2, "dim_aircraft_scd2", [checks.not_null_rule("aircraft_scd_key"), checks.not_null_rule("tail_number")]
        )
    )
    reports.append(
        checks.count_report(
            "dim_aircraft_scd2", "unique_aircraft_scd_key", "unique", "aircraft_scd_key",
            checks.check_unique(scd2, "aircraft_scd_key"),
        )
    )
    reports.append(
        checks.row_rules_report(
            gold["mart_daily_airport_conditions"], "mart_daily_airport_conditions",
            [checks.not_null_rule("date_key"), checks.not_null_rule("airport_code")],
        )
    )
    return reports


_FLIGHT_CODES = {"op_carrier": "carriers", "origin": "airports", "dest": "airports"}
_STAGED_FLIGHT_CODES = {"carrier_code": "carriers", "origin_airport": "airports", "dest_airport": "airports"}
_FLEET_CODES = {"airport_code": "airports", "aircraft_key": "aircraft"}
#: For each feed: the lists that its code columns refer to, before and after staging, how it is staged, and its key.
_CODED_FEEDS = {
    "flight_rows": (_FLIGHT_CODES, _STAGED_FLIGHT_CODES, staging.stage_flights, FLIGHT_KEY),
    "flight_text_rows": (_FLIGHT_CODES, _STAGED_FLIGHT_CODES, staging.stage_flights_text, FLIGHT_KEY),
    "weather_rows": ({"airport_code": "airports"}, {"airport_code": "airports"}, staging.stage_weather, WEATHER_KEY),
    "fleet_days": (_FLEET_CODES, _FLEET_CODES, staging.stage_fleet_days, FLEET_KEY),
}


def unmatched_code_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport, carrier and aircraft codes that the feeds use but the lists lack."""
    codes = {"carriers": "carrier_code", "airports": "airport_code", "aircraft": "tail_number"}
    return code_triage.unmatched_code_triage(
        {name: (read_table(spark, tables_dir, name), used) for name, (used, *_) in _CODED_FEEDS.items()},
        {name: (read_table(spark, tables_dir, name), code) for name, code in codes.items()},
    )


def mend_feed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct miswritten codes in the feeds, rebuild Silver from them, and list every row that changes its key.

    The mended Silver tables go to a new folder; the raw tables stay as they are.
    """
    run_dir = new_run_dir(spark, "mend_feed_codes")
    triage = materialize(unmatched_code_triage(spark, tables_dir).select("list_name", "code", "likely_code"), f"{run_dir}/triage")
    changes = []
    for feed, (raw_codes, codes, stage, key) in _CODED_FEEDS.items():
        raw = read_table(spark, tables_dir, feed)
        materialize(stage(code_triage.mend_codes(raw, raw_codes, triage)), f"{run_dir}/silver/{feed}")
        changes.append(code_triage.mended_keys(feed, stage(raw), key, codes, triage))
    return checks.union_reports(changes)
