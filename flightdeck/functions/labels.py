"""Business labels attached in Silver, and the feed rules they come from.

Each is a CASE chain with first-match semantics; NULL inputs fall through a branch
instead of matching it, exactly as SQL three-valued logic does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay categories, in the order the rule tests them.
DELAY_CATEGORIES = ["cancelled", "unknown", "on_time", "minor_delay", "major_delay"]
ON_TIME_MAX_MINUTES = 15
MINOR_DELAY_MAX_MINUTES = 60

SEASONS = ["Winter", "Spring", "Summer", "Fall"]
UTILIZATION_LEVELS = ["grounded", "idle", "heavy_use", "light_use"]
HEAVY_USE_MIN_FLIGHTS = 3
DAILY_STATUSES = ["Active", "Maintenance", "Retired"]

# Severe-weather thresholds: more rain, more wind, or less visibility than these.
SEVERE_PRECIPITATION_MM = 8
SEVERE_WIND_KMH = 30
SEVERE_VISIBILITY_KM = 2


def delay_category(is_cancelled: Column, dep_delay: Column) -> Column:
    """cancelled; NULL delay unknown; up to 15 on_time; up to 60 minor_delay; else major_delay.

    Bounds are inclusive. NaN sorts above every number in Spark, so a NaN delay is a
    major delay.
    """
    return (
        F.when(is_cancelled, F.lit("cancelled"))
        .when(dep_delay.isNull(), F.lit("unknown"))
        .when(dep_delay <= ON_TIME_MAX_MINUTES, F.lit("on_time"))
        .when(dep_delay <= MINOR_DELAY_MAX_MINUTES, F.lit("minor_delay"))
        .otherwise(F.lit("major_delay"))
    )


def season(day: Column) -> Column:
    """Meteorological season of a date; a NULL date falls through to Fall."""
    month = F.month(day)
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def utilization_level(status: Column, is_scheduled: Column, completed: Column) -> Column:
    """grounded unless Active; idle when not scheduled; heavy_use from 3 completed flights."""
    return (
        F.when(status != "Active", F.lit("grounded"))
        .when(~is_scheduled, F.lit("idle"))
        .when(completed >= HEAVY_USE_MIN_FLIGHTS, F.lit("heavy_use"))
        .otherwise(F.lit("light_use"))
    )


def severe_conditions(precipitation: Column, wind: Column, visibility: Column) -> list[Column]:
    """The three severe-weather conditions; NULL or NaN readings never satisfy one."""

    def known(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value)

    return [
        known(precipitation) & (precipitation > SEVERE_PRECIPITATION_MM),
        known(wind) & (wind > SEVERE_WIND_KMH),
        known(visibility) & (visibility < SEVERE_VISIBILITY_KM),
    ]


def severe_weather_flag(precipitation: Column, wind: Column, visibility: Column) -> Column:
    """1 when any condition holds, 0 when none holds and all readings are known, else NULL."""
    conditions = severe_conditions(precipitation, wind, visibility)
    unknown = [value.isNull() | F.isnan(value) for value in (precipitation, wind, visibility)]
    any_condition = conditions[0] | conditions[1] | conditions[2]
    any_unknown = unknown[0] | unknown[1] | unknown[2]
    return (
        F.when(any_condition, F.lit(1).cast("long"))
        .when(any_unknown, F.lit(None).cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )
