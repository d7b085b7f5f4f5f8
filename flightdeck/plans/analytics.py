"""Reporting models over Silver tables and the daily airport mart.

All of them aggregate before any join, with partial aggregation on the map side, so
their shuffles carry one row per group per task whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import month_start, strict_date, utc_date
from flightdeck.functions.aggregates import count_where, rounded_mean, rounded_share, rounded_sum
from flightdeck.operators.joins import star_join


def _sum_long(column: str):
    return F.sum(F.col(column).cast("long"))


def weather_vs_delays(mart: DataFrame) -> DataFrame:
    """Cancellations and major delays on severe versus calm days, by season."""
    both = mart.where(F.col("total_flights").isNotNull() & F.col("season").isNotNull())
    return (
        both.groupBy("season", "has_severe_weather")
        .agg(
            F.count(F.lit(1)).alias("airport_days"),
            F.sum("total_flights").alias("total_flights"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
            F.sum("major_delay_flights").alias("major_delay_flights"),
        )
        .withColumn("cancel_rate_pct", rounded_share(F.col("cancelled_flights"), F.col("total_flights"), 2))
        .withColumn("major_delay_rate_pct", rounded_share(F.col("major_delay_flights"), F.col("total_flights"), 2))
    )


def airport_month_conditions(mart: DataFrame) -> DataFrame:
    """The daily airport mart rolled up to airport and month."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return mart.groupBy("airport_code", month_start(day).alias("month_start")).agg(
        F.count("total_flights").alias("days_with_flights"),
        F.sum("total_flights").alias("total_flights"),
        F.sum("cancelled_flights").alias("cancelled_flights"),
        count_where(F.col("has_severe_weather")).alias("severe_weather_days"),
        rounded_mean("avg_temp_c", 1).alias("avg_temp_c"),
        F.sum("total_completed_flights").alias("total_completed_flights"),
    )


def mart_feed_coverage(mart: DataFrame) -> DataFrame:
    """Mart rows by which feeds contributed, showing the full outer join keeps every mix."""
    return mart.groupBy(
        F.col("total_flights").isNotNull().alias("has_flights"),
        F.col("season").isNotNull().alias("has_weather"),
        F.col("aircraft_present_count").isNotNull().alias("has_fleet"),
    ).agg(F.count(F.lit(1)).alias("mart_rows"), F.count_distinct("airport_code").alias("airports"))


def worst_delay_airports_daily(flight_stats: DataFrame, top: int = 3, min_flights: int = 20) -> DataFrame:
    """Per day, the ``top`` airports with the highest delayed share among busy airports."""
    candidates = flight_stats.where(F.col("airport_code").isNotNull() & (F.col("total_flights") >= min_flights))
    order = Window.partitionBy("date_key").orderBy(
        F.col("pct_flights_delayed").desc_nulls_last(), F.col("total_flights").desc(), F.col("airport_code").asc()
    )
    return (
        candidates.withColumn("delay_rank", F.row_number().over(order))
        .where(F.col("delay_rank") <= top)
        .select("date_key", "delay_rank", "airport_code", "pct_flights_delayed", "total_flights")
    )


def carrier_month_performance(flights: DataFrame) -> DataFrame:
    """Delay-category counts, on-time share and mean departure delay per carrier and month."""
    category = F.col("delay_category")
    return (
        flights.groupBy("carrier_code", month_start("flight_date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            count_where(category == "on_time").alias("on_time_flights"),
            count_where(category == "minor_delay").alias("minor_delay_flights"),
            count_where(category == "major_delay").alias("major_delay_flights"),
            count_where(category == "cancelled").alias("cancelled_flights"),
            count_where(category == "unknown").alias("unknown_flights"),
            rounded_mean("dep_delay_minutes", 1).alias("avg_dep_delay_minutes"),
        )
        .withColumn("on_time_pct", rounded_share(F.col("on_time_flights"), F.col("total_flights"), 1))
        .select(
            "carrier_code", "month_start", "total_flights", "on_time_flights", "minor_delay_flights",
            "major_delay_flights", "cancelled_flights", "unknown_flights", "on_time_pct", "avg_dep_delay_minutes",
        )
    )


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Delay and cancellation profile of every origin-destination route."""
    return flights.groupBy("origin_airport", "dest_airport").agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_where(F.col("is_cancelled")).alias("cancelled_flights"),
        count_where(F.col("delay_category") == "major_delay").alias("major_delay_flights"),
        rounded_mean("dep_delay_minutes", 1).alias("avg_dep_delay_minutes"),
        rounded_mean("arr_delay_minutes", 1).alias("avg_arr_delay_minutes"),
    )


def busiest_routes(flights: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` routes by staged flights; ties broken by origin then destination."""
    routes = (
        flights.where(F.col("origin_airport").isNotNull() & F.col("dest_airport").isNotNull())
        .groupBy("origin_airport", "dest_airport")
        .agg(F.count(F.lit(1)).alias("total_flights"), count_where(F.col("is_cancelled")).alias("cancelled_flights"))
    )
    order = [F.col("total_flights").desc(), F.col("origin_airport").asc(), F.col("dest_airport").asc()]
    # A per-task top-k followed by one small merge; only ``top`` rows reach the ranking.
    leaders = routes.orderBy(*order).limit(top)
    ranked = leaders.withColumn("route_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("route_rank", "origin_airport", "dest_airport", "total_flights", "cancelled_flights")


def load_factor(rpk, ask):
    """Revenue over available seat-kilometres, in percent to 2 places; NULL without capacity."""
    return F.when(ask != 0, F.round(rpk / ask.cast("double") * F.lit(100), 2))


def fleet_month_utilization(fleet: DataFrame) -> DataFrame:
    """Per aircraft and month: presence, activity, flights, hours and seat-kilometres."""
    return (
        fleet.groupBy("aircraft_key", month_start("flight_date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("days_present"),
            count_where(F.col("operational_status") == "Active").alias("active_days"),
            _sum_long("completed_flight_count").alias("completed_flights"),
            rounded_sum("block_hours", 2).alias("block_hours"),
            _sum_long("available_seat_kilometers").alias("ask"),
            _sum_long("revenue_passenger_kilometers").alias("rpk"),
        )
        .withColumn("load_factor_pct", load_factor(F.col("rpk"), F.col("ask")))
    )


def operator_load_factor(fleet: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Monthly seat-kilometres and load factor per operating airline.

    Days are summed by aircraft and month before they meet the aircraft list.
    """
    monthly = fleet.groupBy("aircraft_key", month_start("flight_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("aircraft_days"),
        _sum_long("available_seat_kilometers").alias("ask"),
        _sum_long("revenue_passenger_kilometers").alias("rpk"),
    )
    operated = star_join(monthly, aircraft, "aircraft_key", "tail_number", {"operator_airline": "operator_airline"})
    return (
        operated.groupBy("operator_airline", "month_start")
        .agg(*(F.sum(c).alias(c) for c in ("aircraft_days", "ask", "rpk")))
        .withColumn("load_factor_pct", load_factor(F.col("rpk"), F.col("ask")))
    )


def severe_weather_cancellation_rate(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Per origin airport, cancellation rates on severe and on calm weather days.

    Flights are first reduced to one row per (date, origin) so the join with weather
    moves day-level counts, not flights, and a hub airport's volume never meets the
    join as raw rows.
    """
    daily = flights.groupBy("flight_date", "origin_airport").agg(
        F.count(F.lit(1)).alias("flights"), count_where(F.col("is_cancelled")).alias("cancelled")
    )
    days = weather.where(F.col("has_severe_weather").isNotNull()).select(
        F.col("observation_date").alias("flight_date"), F.col("airport_code").alias("origin_airport"), "has_severe_weather"
    )
    paired = daily.join(days, ["flight_date", "origin_airport"], "inner")
    severe = F.col("has_severe_weather")
    return (
        paired.groupBy(F.col("origin_airport").alias("airport_code"))
        .agg(
            F.sum(F.when(severe, F.col("flights")).otherwise(0)).alias("severe_flights"),
            F.sum(F.when(severe, F.col("cancelled")).otherwise(0)).alias("severe_cancelled"),
            F.sum(F.when(~severe, F.col("flights")).otherwise(0)).alias("calm_flights"),
            F.sum(F.when(~severe, F.col("cancelled")).otherwise(0)).alias("calm_cancelled"),
        )
        .withColumn("severe_cancel_pct", rounded_share(F.col("severe_cancelled"), F.col("severe_flights"), 2))
        .withColumn("calm_cancel_pct", rounded_share(F.col("calm_cancelled"), F.col("calm_flights"), 2))
    )


def late_arrival_report(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per feed by whole days between business date and the UTC load day."""
    lags = None
    for feed, (raw, date_column) in feeds.items():
        part = raw.select(
            F.lit(feed).alias("feed"),
            F.datediff(utc_date("_ingested_at"), strict_date(date_column)).alias("lag_days"),
        ).where(F.col("lag_days").isNotNull())
        lags = part if lags is None else lags.unionByName(part)
    counts = lags.groupBy("feed", "lag_days").agg(F.count(F.lit(1)).alias("row_count"))
    feed_total = F.sum("row_count").over(Window.partitionBy("feed"))
    return counts.withColumn("share_pct", rounded_share(F.col("row_count"), feed_total, 2))


def flight_correction_audit(raw: DataFrame) -> DataFrame:
    """Flight keys loaded more than once: loads, distinct versions, and whether the kept
    version differs from the first.

    Most flights are loaded once. Those are found by counting hashes of their keys and set aside, so only
    the others are compared. One aggregation by key replaces a window over raw rows, so even a key repeated in a third
    of all rows is combined map-side. The versions of the first and the last load are the
    extremes of (load, version) and of (minus load, version).
    """
    key = ["fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest"]
    hashed = raw.withColumn("__key", F.xxhash64(*key))
    repeated = hashed.groupBy("__key").count().where(F.col("count") > 1)
    raw = hashed.join(repeated, "__key", "left_semi")
    version, load = F.struct("dep_delay", "arr_delay", "cancelled").alias("version"), F.unix_micros("_ingested_at")
    later, sooner = F.struct(load.alias("load"), version), F.struct((-load).alias("load"), version)
    per_key = raw.groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("_ingested_at").alias("load_count"),
        F.count_distinct(version).alias("version_count"),
        F.min("_ingested_at").alias("first_loaded_at"),
        F.max("_ingested_at").alias("last_loaded_at"),
        F.array(*(x["version"] for x in (F.min(later), F.max(sooner), F.min(sooner), F.max(later)))).alias("ends"),
    )
    changed = F.size(F.array_distinct("ends")) > 1
    return per_key.where(F.col("row_count") > 1).withColumn("changed", changed).drop("ends")


def approx_distinct_flights_per_origin_day(raw: DataFrame, log2_buckets: int = 12) -> DataFrame:
    """Estimated distinct flights per raw (date, origin), by HyperLogLog sketches.

    Each task keeps one sketch of bounded size per group and the shuffle merges sketches, so
    the cost does not grow with repeats or reloads of a flight. Small groups are counted exactly.
    """
    parts = [F.col(c) for c in ("op_carrier", "op_carrier_fl_num", "dest")]
    triple = F.when(parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(), F.xxhash64(*parts))
    return raw.groupBy("fl_date", "origin").agg(F.hll_sketch_estimate(F.hll_sketch_agg(triple, log2_buckets)).alias("distinct_flights"))


def approx_distinct_aircraft_per_airport_month(raw: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct aircraft per airport and month of the raw utilization feed."""
    return raw.groupBy("airport_code", month_start(strict_date("fl_date")).alias("month_start")).agg(
        F.approx_count_distinct("aircraft_key", rsd).alias("distinct_aircraft")
    )


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per origin and month.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    ``1 / accuracy`` of the group size), merged across tasks; ``n`` is exact.
    """
    delay = F.col("dep_delay_minutes")
    flown = flights.where((F.col("is_cancelled") == F.lit(False)) & delay.isNotNull() & ~F.isnan(delay))
    quantiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        flown.groupBy("origin_airport", month_start("flight_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select(
            "origin_airport", "month_start", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def route_week_delay_trend(flights: DataFrame) -> DataFrame:
    """Per route and week (weeks start on Monday): flights, delayed share, and the change of
    that share against the route's previous week with flights.

    Flights are reduced to one row per route and week before the window, so the window
    orders weeks, never flights.
    """
    delayed = F.col("delay_category").isin("minor_delay", "major_delay")
    weekly = (
        flights.where(
            F.col("origin_airport").isNotNull() & F.col("dest_airport").isNotNull() & F.col("flight_date").isNotNull()
        )
        .groupBy("origin_airport", "dest_airport", F.date_trunc("week", "flight_date").cast("date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("total_flights"), count_where(delayed).alias("delayed_flights"))
        .withColumn("pct_flights_delayed", rounded_share(F.col("delayed_flights"), F.col("total_flights"), 1))
    )
    previous = Window.partitionBy("origin_airport", "dest_airport").orderBy("week_start")
    return weekly.withColumn(
        "change_vs_previous_week",
        F.round(F.col("pct_flights_delayed") - F.lag("pct_flights_delayed").over(previous), 1),
    ).select(
        "origin_airport", "dest_airport", "week_start", "total_flights", "delayed_flights",
        "pct_flights_delayed", "change_vs_previous_week",
    )
